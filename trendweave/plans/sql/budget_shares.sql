-- Budget report: yearly mean of the raw points per area and option over the category-year's grand total.
WITH o AS ({{_options}}),
y AS (SELECT category_id, country, geo_code, option, year(date)::INT AS year, avg(value) AS v FROM o GROUP BY ALL),
t AS (SELECT *, v / nullif(sum(v) OVER (PARTITION BY category_id, year), 0) AS share FROM y)
SELECT t.category_id, make_date(t.year, 12, 31) AS date, a.name_en AS REGION, t.option AS TAG, t.share AS "Index"
FROM t LEFT JOIN geo_areas a ON a.country = t.country AND a.code = t.geo_code
