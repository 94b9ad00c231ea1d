-- Areas with English names replaced by their local names and the country code BN by 'Brennmark'.
WITH names AS (SELECT name_en, min(name_local) AS name_local FROM geo_areas WHERE name_en IS NOT NULL GROUP BY name_en)
SELECT g.area_id, CASE WHEN g.country = 'BN' THEN 'Brennmark' ELSE g.country END AS country,
       coalesce(n.name_local, g.name_en) AS name_en
FROM geo_areas g LEFT JOIN names n ON n.name_en = g.name_en
