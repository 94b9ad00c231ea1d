-- Option shares per category, area and date; dates whose sum is 0 or null are dropped.
WITH o AS ({{_options}}),
t AS (SELECT *, sum(value) OVER (PARTITION BY category_id, geo_code, date) AS total FROM o)
SELECT category_id, geo_code, date, option, value / total AS share FROM t WHERE total IS NOT NULL AND total <> 0
