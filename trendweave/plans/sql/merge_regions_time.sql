-- Member areas of each merged region folded per keyword and date in member order, r = (r + v) / 2 (null when a
-- present member lacks the date or value), then scaled to the merged series' peak (0-1).
WITH it AS (
  SELECT * REPLACE (trim(keyword) AS keyword) FROM interest_time
), cur AS (
  SELECT * FROM it QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY keyword, geo_code)
), members AS ({{_merge_members}}),
s AS (
  SELECT c.keyword, m.merged_code, m.member_pos, c.date, c.value, c.geo_code
  FROM cur c JOIN members m ON m.country = c.country AND m.member_code = c.geo_code
), present AS (SELECT keyword, merged_code, count(DISTINCT geo_code) AS n FROM s GROUP BY ALL),
g AS (SELECT keyword, merged_code, date, list(value ORDER BY member_pos) AS vals, count(*) AS k FROM s GROUP BY ALL),
r AS (
  SELECT g.keyword, g.merged_code, g.date,
         CASE WHEN g.k = p.n THEN list_reduce(g.vals, lambda acc, v: (acc + v) / 2.0) END AS r
  FROM g JOIN present p USING (keyword, merged_code)
)
SELECT keyword, merged_code AS geo_code, date, r / nullif(max(r) OVER (PARTITION BY keyword, merged_code), 0) AS value
FROM r
