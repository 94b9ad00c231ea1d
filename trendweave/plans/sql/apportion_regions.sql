-- Scaled regional chart values relative to the regional sum S, to the national value N, and as parts x * N / S.
WITH scaled AS ({{_chart_scaled}}),
sums AS (
  SELECT tag_id, Year, Month, sum(xs) FILTER (WHERE flag = 0) AS S, max(xs) FILTER (WHERE flag = 1) AS N
  FROM scaled GROUP BY ALL
)
SELECT s.tag AS TAG, s.REGION, s.Year, s.Month,
       s.xs / nullif(u.S, 0) AS by_sum,
       s.xs / nullif(u.N, 0) AS by_nation,
       CASE WHEN s.xs IS NULL THEN NULL WHEN u.S IS NULL OR u.S = 0 THEN NULL
            WHEN u.N IS NULL OR u.N = 0 THEN 0.0 ELSE s.xs * u.N / u.S END AS apportioned
FROM scaled s JOIN sums u USING (tag_id, Year, Month) WHERE s.flag = 0
