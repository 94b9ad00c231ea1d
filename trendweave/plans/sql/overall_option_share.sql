-- Each option's all-time mean over the sum of the options' means, per category and area.
WITH o AS ({{_options}}),
m AS (SELECT category_id, geo_code, option, avg(value) AS m FROM o GROUP BY ALL)
SELECT category_id, geo_code, option, m / nullif(sum(m) OVER (PARTITION BY category_id, geo_code), 0) AS share FROM m
