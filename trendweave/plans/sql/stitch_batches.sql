-- Comparison batches of each category and area chained onto one scale by their shared winners.
SELECT category_id, category, geo_code, keyword, option, date, value FROM ({{_stitched}})
