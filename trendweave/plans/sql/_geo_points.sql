-- Latest geo vector of each trimmed keyword with its region code: the row's code, else the area of the
-- same country whose local name, or else English name, equals the reported name; rows without one dropped.
WITH g AS (
  SELECT * REPLACE (trim(keyword) AS keyword) FROM interest_geo
), cur AS (
  SELECT * FROM g QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY keyword)
), coded AS (
  SELECT cur.*, coalesce(
           cur.geo_code,
           (SELECT min(a.code) FROM geo_areas a WHERE a.country = cur.country AND a.name_local = cur.geo_name),
           (SELECT min(a.code) FROM geo_areas a WHERE a.country = cur.country AND a.name_en = cur.geo_name)
         ) AS region_code
  FROM cur
)
SELECT * FROM coded WHERE region_code IS NOT NULL
