-- As the merged monthly counts of 'dog' and 'Wedding' tags, counting only tickets that carry answers.
WITH cur AS (
  SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) = 1
), reg AS (
  SELECT l.locality_id, a.name_local AS region_name
  FROM localities l JOIN provinces p USING (province_id) JOIN geo_areas a ON a.area_id = p.region_id
), merged_id AS (SELECT min(tag_id) AS id FROM tags WHERE name IN ('Dog sitter', 'Dog walking'))
SELECT year(c.status_new_at)::INT AS year, month(c.status_new_at)::INT AS month, r.region_name,
       CASE WHEN t.name IN ('Dog sitter', 'Dog walking') THEN (SELECT id FROM merged_id) ELSE t.tag_id END AS tag_id,
       CASE WHEN t.name IN ('Dog sitter', 'Dog walking') THEN 'Dog care' ELSE t.name END AS tag,
       count(c.fields)::BIGINT AS n_answered
FROM cur c JOIN tags t USING (tag_id) LEFT JOIN reg r USING (locality_id)
WHERE c.status_new_at >= TIMESTAMP '2018-01-01'
  AND (contains(strip_accents(lower(t.name)), 'dog') OR contains(strip_accents(lower(t.name)), 'wedding'))
GROUP BY ALL
