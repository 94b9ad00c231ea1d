-- Geo weights of 2019 and comparisons of all tags per region and nation, from monthly ticket counts.
WITH counts AS (
  SELECT region_country AS country, region_code, tag, date_trunc('month', status_new_at)::DATE AS date, count(*) AS n
  FROM ({{_current_areas}}) WHERE region_code IS NOT NULL AND status_new_at >= TIMESTAMP '2018-01-01' GROUP BY ALL
), yearly AS (SELECT country, tag, region_code, sum(n) AS n FROM counts WHERE year(date) = 2019 GROUP BY ALL),
areas AS (
  SELECT country, region_code, tag, date, n FROM counts
  UNION ALL SELECT country, country, tag, date, sum(n) FROM counts GROUP BY country, tag, date
), grid AS (
  SELECT * FROM (SELECT DISTINCT country, region_code, date FROM areas) JOIN (SELECT DISTINCT country, tag FROM counts) USING (country)
)
SELECT country, tag, region_code, 'geo' AS kind, NULL::DATE AS date, 100.0 * n / max(n) OVER (PARTITION BY country, tag) AS value FROM yearly
UNION ALL
SELECT country, tag, region_code, 'comparison', date, 100.0 * coalesce(n, 0) / max(n) OVER (PARTITION BY country, region_code)
FROM grid LEFT JOIN areas USING (country, region_code, tag, date)
