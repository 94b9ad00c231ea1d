-- A tag's ticket volume per region in 2021, scaled across its regions.
WITH cur AS (
  SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) = 1
), reg AS (
  SELECT l.locality_id, a.code AS region_code
  FROM localities l JOIN provinces p USING (province_id) JOIN geo_areas a ON a.area_id = p.region_id
), c AS (
  SELECT c.tag_id, r.region_code, count(*)::BIGINT AS n_tickets
  FROM cur c JOIN tags t USING (tag_id) JOIN reg r USING (locality_id)
  WHERE year(c.status_new_at) = 2021
  GROUP BY ALL
)
SELECT tag_id, region_code, n_tickets, 100.0 * n_tickets / max(n_tickets) OVER (PARTITION BY tag_id) AS index FROM c
