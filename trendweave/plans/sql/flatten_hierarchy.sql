-- Geography as one node table: countries (0), regions (1), provinces (2), localities (3), with parent ids and
-- country-prefixed codes; nodes whose parent is missing keep the parent id and get no country.
WITH nat AS (SELECT country, area_id AS nat_id FROM geo_areas WHERE is_national),
countries AS (
  SELECT area_id AS node_id, NULL::BIGINT AS parent_id, 0 AS depth, country, name_local AS name
  FROM geo_areas WHERE is_national
), regions AS (
  SELECT g.area_id, n.nat_id, 1, g.country, g.name_local
  FROM geo_areas g LEFT JOIN nat n USING (country) WHERE NOT g.is_national
), provs AS (
  SELECT p.province_id, p.region_id, 2, g.country, p.name
  FROM provinces p LEFT JOIN geo_areas g ON g.area_id = p.region_id
), locs AS (
  SELECT l.locality_id, l.province_id, 3, pr.country, l.name
  FROM localities l LEFT JOIN provs pr ON pr.province_id = l.province_id
), nodes AS (
  SELECT * FROM countries UNION ALL SELECT * FROM regions UNION ALL SELECT * FROM provs UNION ALL SELECT * FROM locs
)
SELECT node_id, parent_id, depth::INT AS depth, country, name, country || '-' || node_id::VARCHAR AS code FROM nodes
