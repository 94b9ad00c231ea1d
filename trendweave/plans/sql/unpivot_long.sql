-- Option series written wide and unpivoted: every option of the category on every (area, date) row of the
-- category, with the option's value there or null.
WITH o AS ({{_options}}),
keys AS (SELECT DISTINCT category_id, geo_code, date FROM o),
opts AS (SELECT DISTINCT category_id, option FROM o),
cells AS (SELECT category_id, geo_code, date, option, sum(value) AS value FROM o GROUP BY ALL)
SELECT k.category_id, k.geo_code, k.date, p.option, c.value
FROM keys k JOIN opts p USING (category_id)
LEFT JOIN cells c ON c.category_id = k.category_id AND c.geo_code = k.geo_code AND c.date = k.date
                 AND c.option = p.option
