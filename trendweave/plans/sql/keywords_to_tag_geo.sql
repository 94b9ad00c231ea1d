-- Tag Geo weights: mean of the tag's keywords per region, on 0-100 against the tag's top region, rounded half-even.
WITH pts AS ({{_geo_points}}),
kt AS (SELECT DISTINCT tag_id, tag, trim(keyword) AS keyword FROM tag_keywords WHERE tag IS NOT NULL),
m AS (SELECT kt.tag_id, kt.tag, p.region_code, avg(p.value) AS m FROM pts p JOIN kt USING (keyword) GROUP BY ALL)
SELECT tag_id, tag, region_code,
       coalesce(round_even(m / nullif(max(m) OVER (PARTITION BY tag_id), 0) * 100.0, 0), 0.0) AS value
FROM m
