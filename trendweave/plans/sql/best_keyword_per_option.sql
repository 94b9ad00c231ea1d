-- Comparison series per option, from the option's standing keyword.
SELECT category_id, category, geo_code, option, keyword, date, value FROM ({{_options}})
