-- Winner of each comparison batch: the keyword reaching 100 with the highest mean, ties by keyword.
WITH s AS (
  SELECT category_id, geo_code, batch_no, keyword, avg(value) AS mean, bool_or(coalesce(value = 100, false)) AS hit
  FROM comparison_batches GROUP BY ALL
), b AS (SELECT DISTINCT category_id, geo_code, batch_no FROM comparison_batches),
w AS (
  SELECT * FROM s WHERE hit QUALIFY row_number() OVER (PARTITION BY category_id, geo_code, batch_no ORDER BY mean DESC, keyword) = 1
)
SELECT b.category_id, b.geo_code, b.batch_no, w.keyword AS winner, w.mean FROM b LEFT JOIN w USING (category_id, geo_code, batch_no)
