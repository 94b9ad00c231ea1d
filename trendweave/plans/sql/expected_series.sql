-- Series a release needs per (keyword, country): Time for every area of the country, Geo for the nation.
WITH kw AS (SELECT DISTINCT trim(keyword) AS keyword, country FROM tag_keywords WHERE tag IS NOT NULL),
time_rows AS (
  SELECT kw.keyword, kw.country, g.code AS geo_code, 'Time' AS dimension
  FROM kw JOIN geo_areas g ON g.country = kw.country
),
geo_rows AS (SELECT keyword, country, country AS geo_code, 'Geo' AS dimension FROM kw)
SELECT t.keyword, t.country, t.geo_code, t.dimension,
       EXISTS (SELECT 1 FROM interest_time i WHERE i.keyword = t.keyword AND i.geo_code = t.geo_code) AS present
FROM time_rows t
UNION ALL
SELECT r.keyword, r.country, r.geo_code, r.dimension,
       EXISTS (SELECT 1 FROM interest_geo i WHERE i.keyword = r.keyword AND i.country = r.country) AS present
FROM geo_rows r
