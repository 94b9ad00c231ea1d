-- The two options with the smallest text of each category (with at least two) merged into 'Combined'
-- by the mean of their non-null values per area and date; other options unchanged.
WITH o AS ({{_options}}),
d AS (SELECT DISTINCT category_id, option FROM o),
members AS (
  SELECT category_id, option FROM (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY option) AS r,
           count(*) OVER (PARTITION BY category_id) AS n
    FROM d) WHERE n >= 2 AND r <= 2
)
SELECT o.category_id, o.geo_code, CASE WHEN m.option IS NOT NULL THEN 'Combined' ELSE o.option END AS option,
       o.date, avg(o.value) AS value
FROM o LEFT JOIN members m ON m.category_id = o.category_id AND m.option = o.option
GROUP BY ALL
