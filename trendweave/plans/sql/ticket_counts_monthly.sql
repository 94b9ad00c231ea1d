-- Tickets per year, month, local region name and tag name opened after the cut-off.
WITH cur AS (
  SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) = 1
), reg AS (
  SELECT l.locality_id, a.name_local AS region_name
  FROM localities l JOIN provinces p USING (province_id) JOIN geo_areas a ON a.area_id = p.region_id
)
SELECT year(c.status_new_at)::INT AS year, month(c.status_new_at)::INT AS month, r.region_name,
       t.name AS tag_name, count(*)::BIGINT AS n_tickets
FROM cur c LEFT JOIN tags t USING (tag_id) LEFT JOIN reg r USING (locality_id)
WHERE c.status_new_at > TIMESTAMP '2018-12-31 00:00:00'
GROUP BY ALL
