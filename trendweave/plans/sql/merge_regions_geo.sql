-- Geo vectors with member areas replaced by the plain mean of their values, every keyword on 0-100 against its
-- top region, nulls and zero peaks giving 0.
WITH pts AS ({{_geo_points}}),
members AS ({{_merge_members}}),
j AS (
  SELECT p.keyword, coalesce(m.merged_code, p.region_code) AS region_code, p.value
  FROM pts p LEFT JOIN members m ON m.country = p.country AND m.member_code = p.region_code
), g AS (SELECT keyword, region_code, avg(value) AS v FROM j GROUP BY ALL)
SELECT keyword, region_code, coalesce(v / nullif(max(v) OVER (PARTITION BY keyword), 0) * 100.0, 0.0) AS value FROM g
