-- Whole keyword route: tag Time ('time'), tag Geo ('geo', no date) and geo-adjusted ('adjusted') series.
WITH tt AS ({{keywords_to_tag_time}}),
tg AS ({{keywords_to_tag_geo}}),
adj AS ({{adjust_by_geo}}),
names AS (SELECT DISTINCT tag_id, tag FROM tt)
SELECT tag_id, tag, geo_code, 'time' AS kind, date, value FROM tt
UNION ALL
SELECT tag_id, tag, region_code, 'geo', NULL::DATE, value FROM tg
UNION ALL
SELECT a.tag_id, n.tag, a.geo_code, 'adjusted', a.date, a.adjusted FROM adj a JOIN names n USING (tag_id)
