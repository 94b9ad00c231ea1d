-- Each keyword in all its areas on the dates every area has a value: monthly means on one shared 0-100 scale,
-- rounded half-even (the share is taken before the factor 100).
WITH it AS (
  SELECT * REPLACE (trim(keyword) AS keyword) FROM interest_time
), cur AS (
  SELECT * FROM it QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY keyword, geo_code)
), n_areas AS (SELECT keyword, count(DISTINCT geo_code) AS n FROM cur GROUP BY keyword),
full_dates AS (
  SELECT c.keyword, c.date FROM cur c JOIN n_areas a USING (keyword)
  GROUP BY c.keyword, c.date, a.n HAVING count(c.value) = a.n
), m AS (
  SELECT c.keyword, c.geo_code, last_day(c.date)::DATE AS date, avg(c.value) AS m
  FROM cur c JOIN full_dates f USING (keyword, date) GROUP BY ALL
)
SELECT keyword, geo_code, date,
       coalesce(round_even(m / nullif(max(m) OVER (PARTITION BY keyword), 0) * 100.0, 0), 0) AS value
FROM m
