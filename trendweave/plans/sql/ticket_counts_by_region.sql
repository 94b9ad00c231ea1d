-- Per-region counts of BN's dog tags, and of all BN tags per region.
WITH cur AS (
  SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) = 1
), reg AS (
  SELECT l.locality_id, a.name_local AS region_name
  FROM localities l JOIN provinces p USING (province_id) JOIN geo_areas a ON a.area_id = p.region_id
), b AS (
  SELECT r.region_name, c.tag_id, t.name AS tag
  FROM cur c JOIN tags t USING (tag_id) LEFT JOIN reg r USING (locality_id)
  WHERE c.country = 'BN' AND c.status_new_at >= TIMESTAMP '2018-01-01'
)
SELECT region_name, tag_id, tag, false AS is_total, count(*)::BIGINT AS n_tickets FROM b
WHERE contains(lower(tag), 'dog') GROUP BY ALL
UNION ALL
SELECT region_name, NULL::BIGINT, NULL::VARCHAR, true, count(*)::BIGINT FROM b GROUP BY region_name
