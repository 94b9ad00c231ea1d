-- Comparison batches of each category and area on one scale, with the category's country.
WITH pts AS (
  SELECT category_id, geo_code, batch_no, keyword, date, min(category) AS category, min(country) AS country,
         min(option) AS option, avg(value) AS value
  FROM comparison_batches GROUP BY category_id, geo_code, batch_no, keyword, date
), stats AS (
  SELECT category_id, geo_code, batch_no, keyword, avg(value) AS mean, bool_or(coalesce(value = 100, false)) AS hit
  FROM comparison_batches GROUP BY ALL
), winners AS (
  SELECT category_id, geo_code, batch_no, keyword AS winner, mean FROM stats WHERE hit
  QUALIFY row_number() OVER (PARTITION BY category_id, geo_code, batch_no ORDER BY mean DESC, keyword) = 1
), chained AS (
  SELECT *, lag(winner) OVER (PARTITION BY category_id, geo_code ORDER BY batch_no) AS prev FROM winners
), factors AS (
  SELECT c.category_id, c.geo_code, c.batch_no,
         CASE WHEN c.prev IS NOT NULL AND c.prev <> c.winner AND p.keyword IS NOT NULL
              THEN p.mean / nullif(c.mean, 0) ELSE 1.0 END AS factor
  FROM chained c
  LEFT JOIN stats p ON p.category_id = c.category_id AND p.geo_code = c.geo_code AND p.batch_no = c.batch_no
                   AND p.keyword = c.prev
), multipliers AS (
  SELECT category_id, geo_code, batch_no,
         CASE WHEN sum(CASE WHEN factor IS NULL THEN 1 ELSE 0 END) OVER later > 0 THEN NULL
              ELSE coalesce(product(factor) OVER later, 1.0) END AS multiplier
  FROM factors
  WINDOW later AS (PARTITION BY category_id, geo_code ORDER BY batch_no
                   ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), kept AS (
  SELECT p.*, m.multiplier FROM pts p JOIN multipliers m USING (category_id, geo_code, batch_no)
  QUALIFY p.batch_no = max(p.batch_no) OVER (PARTITION BY p.category_id, p.geo_code, p.keyword)
)
SELECT category_id, category, country, geo_code, keyword, trim(option) AS option, date, value * multiplier AS value
FROM kept
