-- Chart of country BN: regional (flag 0) and national-part (flag 1) monthly index per tag and region.
WITH scaled AS ({{_chart_scaled}}),
sums AS (
  SELECT tag_id, Year, Month, sum(xs) FILTER (WHERE flag = 0) AS S, max(xs) FILTER (WHERE flag = 1) AS N
  FROM scaled GROUP BY ALL
)
SELECT tag AS TAG, REGION, Year, Month, xs AS "Index", flag AS Country_chosen FROM scaled
UNION ALL
SELECT s.tag, s.REGION, s.Year, s.Month,
       CASE WHEN s.xs IS NULL THEN NULL WHEN u.S IS NULL OR u.S = 0 THEN NULL
            WHEN u.N IS NULL OR u.N = 0 THEN 0.0 ELSE s.xs * u.N / u.S END, 1
FROM scaled s JOIN sums u USING (tag_id, Year, Month) WHERE s.flag = 0
