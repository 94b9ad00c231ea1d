-- Current tickets with a known tag and a region, counted per (tag name, local region name, year, month).
WITH cur AS (
  SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) = 1
), reg AS (
  SELECT l.locality_id, a.name_local AS region
  FROM localities l JOIN provinces p USING (province_id) JOIN geo_areas a ON a.area_id = p.region_id
)
SELECT t.name AS tag, r.region, year(c.status_new_at)::INT AS year, month(c.status_new_at)::INT AS month,
       count(*)::BIGINT AS n_tickets
FROM cur c JOIN tags t USING (tag_id) JOIN reg r USING (locality_id)
WHERE r.region IS NOT NULL
GROUP BY ALL
