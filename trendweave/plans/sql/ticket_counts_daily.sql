-- Daily new tickets per tag and region for every tag name used in country MZ.
WITH cur AS (
  SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) = 1
), reg AS (
  SELECT l.locality_id, a.name_local AS region_name
  FROM localities l JOIN provinces p USING (province_id) JOIN geo_areas a ON a.area_id = p.region_id
)
SELECT c.tag_id, t.name AS tag_name, CAST(c.status_new_at AS DATE) AS date, r.region_name, count(*)::BIGINT AS n_tickets
FROM cur c JOIN tags t USING (tag_id) LEFT JOIN reg r USING (locality_id)
WHERE c.status_new_at >= TIMESTAMP '2018-01-01' AND t.name IN (SELECT name FROM tags WHERE country = 'MZ')
GROUP BY ALL
