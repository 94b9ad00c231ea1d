-- Percent of the series peak (0 for a null value or zero peak), rounded half-even, and value / 3 to 2 places.
WITH it AS (
  SELECT * REPLACE (trim(keyword) AS keyword) FROM interest_time
), cur AS (
  SELECT * FROM it QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY keyword, geo_code)
), p AS (
  SELECT keyword, geo_code, date, value,
         coalesce(value / nullif(max(value) OVER (PARTITION BY keyword, geo_code), 0) * 100.0, 0.0) AS pct
  FROM cur
)
SELECT keyword, geo_code, date, pct, round_even(pct, 0) AS r0, round_even(value / 3.0, 2) AS r2 FROM p
