-- A tag's share of all tickets in a region, scaled across the tag's regions.
WITH cur AS (
  SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) = 1
), reg AS (
  SELECT l.locality_id, a.code AS region_code
  FROM localities l JOIN provinces p USING (province_id) JOIN geo_areas a ON a.area_id = p.region_id
), c AS (
  SELECT r.region_code, c.tag_id, t.tag_id IS NOT NULL AS known, count(*) AS n
  FROM cur c LEFT JOIN tags t USING (tag_id) JOIN reg r USING (locality_id)
  WHERE c.status_new_at >= TIMESTAMP '2018-01-01'
  GROUP BY ALL
), s AS (
  SELECT *, n / sum(n) OVER (PARTITION BY region_code) AS share FROM c
)
SELECT tag_id, region_code, share, 100.0 * share / max(share) OVER (PARTITION BY tag_id) AS weight FROM s WHERE known
