-- Weekly series to calendar months (labelled by month end): mean, max, min (null when empty), sum (0 when empty).
WITH it AS (
  SELECT * REPLACE (trim(keyword) AS keyword) FROM interest_time
), cur AS (
  SELECT * FROM it QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY keyword, geo_code)
), bounds AS (
  SELECT keyword, geo_code, date_trunc('month', min(date)) AS lo, date_trunc('month', max(date)) AS hi
  FROM cur GROUP BY ALL
), months AS (
  SELECT keyword, geo_code, last_day(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)))::DATE AS date FROM bounds
), agg AS (
  SELECT keyword, geo_code, last_day(date)::DATE AS date, avg(value) AS mean, max(value) AS max, min(value) AS min,
         sum(value) AS sum
  FROM cur GROUP BY ALL
)
SELECT m.keyword, m.geo_code, m.date, a.mean, a.max, a.min, coalesce(a.sum, 0.0) AS sum
FROM months m LEFT JOIN agg a USING (keyword, geo_code, date)
