-- Clean current ticket table: the latest export of each ticket whose tag exists and whose locality is null or
-- exists, with the tag name and the region code reached through province and area.
WITH cur AS (
  SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) = 1
), reg AS (
  SELECT l.locality_id, a.code AS region_code
  FROM localities l LEFT JOIN provinces p USING (province_id) LEFT JOIN geo_areas a ON a.area_id = p.region_id
)
SELECT c.ticket_id, c.status_new_at, c.loaded_at, c.tag_id, t.name AS tag, c.country, c.locality_id, r.region_code,
       c.fields
FROM cur c JOIN tags t USING (tag_id) LEFT JOIN reg r USING (locality_id)
WHERE c.locality_id IS NULL OR r.locality_id IS NOT NULL
