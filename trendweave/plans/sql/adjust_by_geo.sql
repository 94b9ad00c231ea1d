-- Regional tag Time series weighted by the tag's Geo value of the same region (value * weight / 100).
WITH tt AS ({{keywords_to_tag_time}}),
tg AS ({{keywords_to_tag_geo}})
SELECT tt.tag_id, tt.geo_code, tt.date, tt.value * tg.value / 100.0 AS adjusted
FROM tt JOIN tg ON tg.tag_id = tt.tag_id AND tg.region_code = tt.geo_code
WHERE tt.geo_code NOT IN (SELECT code FROM geo_areas WHERE is_national AND code IS NOT NULL)
