-- Chart, table and map rows of every country from search interest, with merged regions.
WITH roll AS MATERIALIZED ({{merged_region_rollup}}),
members AS ({{_merge_members}}),
areas AS (
  SELECT country, code, is_national FROM geo_areas WHERE code NOT IN (SELECT member_code FROM members)
  UNION ALL SELECT DISTINCT country, merged_code, false FROM members
), s AS (
  SELECT r.*, a.country, a.is_national FROM roll r JOIN areas a ON a.code = r.geo_code
  WHERE r.kind = CASE WHEN a.is_national THEN 'time' ELSE 'adjusted' END
), ok AS (SELECT tag_id FROM s WHERE NOT is_national GROUP BY tag_id HAVING count(DISTINCT geo_code) >= 5),
monthly AS (
  SELECT tag_id, country, geo_code, year(date)::INT AS Year, (month(date) - 1)::INT AS Month, avg(value) / 100 AS x, is_national::INT AS flag
  FROM s WHERE tag_id IN (FROM ok) AND year(date) >= 2019 GROUP BY ALL
), months AS (SELECT DISTINCT tag_id, country, Year, Month FROM monthly),
base AS (
  SELECT tag_id, geo_code, Year, Month, x, flag FROM monthly
  UNION ALL
  SELECT m.tag_id, a.code, m.Year, m.Month, NULL, 0 FROM months m JOIN areas a ON a.country = m.country AND NOT a.is_national
  WHERE NOT EXISTS (SELECT 1 FROM monthly o WHERE o.tag_id = m.tag_id AND o.geo_code = a.code)
), scaled AS (SELECT *, x / nullif(max(x) OVER (PARTITION BY tag_id, flag), 0) AS xs FROM base),
sums AS (
  SELECT tag_id, Year, Month, sum(xs) FILTER (WHERE flag = 0) AS s, max(xs) FILTER (WHERE flag = 1) AS n FROM scaled GROUP BY ALL
), chart AS (
  SELECT tag_id, geo_code, Year, Month, flag, xs AS value, true AS own FROM scaled
  UNION ALL
  SELECT tag_id, geo_code, Year, Month, 1,
         CASE WHEN xs IS NULL OR s IS NULL OR s = 0 THEN NULL WHEN n IS NULL OR n = 0 THEN 0 ELSE xs * n / s END, false
  FROM scaled JOIN sums USING (tag_id, Year, Month) WHERE flag = 0
)
SELECT 'chart' AS report, tag_id, geo_code, Year, Month, flag AS Country_chosen, value FROM chart
UNION ALL
SELECT 'table', tag_id, geo_code, Year, Month, flag, value / nullif(sum(value) OVER (PARTITION BY tag_id, geo_code, Year), 0)
FROM chart WHERE own
UNION ALL SELECT 'map', tag_id, geo_code, NULL, NULL, NULL, value / 10 FROM roll WHERE kind = 'geo'
