-- Monthly means of each current series back on 0-100 against the series' top month, rounded half-even.
-- The share is taken before the factor 100 (m / max * 100), which decides near-ties such as 43.4999.
WITH it AS (
  SELECT * REPLACE (trim(keyword) AS keyword) FROM interest_time
), cur AS (
  SELECT * FROM it QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY keyword, geo_code)
), m AS (
  SELECT keyword, geo_code, last_day(date)::DATE AS date, avg(value) AS m
  FROM cur WHERE value IS NOT NULL GROUP BY ALL
)
SELECT keyword, geo_code, date,
       coalesce(round_even(m / nullif(max(m) OVER (PARTITION BY keyword, geo_code), 0) * 100.0, 0), 0) AS value
FROM m
