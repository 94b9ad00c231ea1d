-- Current series values scaled so each (keyword, area) peak is 100; null for null values or a zero peak.
WITH it AS (
  SELECT * REPLACE (trim(keyword) AS keyword) FROM interest_time
), cur AS (
  SELECT * FROM it QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY keyword, geo_code)
)
SELECT keyword, geo_code, date,
       value / nullif(max(value) OVER (PARTITION BY keyword, geo_code), 0) * 100.0 AS scaled
FROM cur
