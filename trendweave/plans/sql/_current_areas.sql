-- Current tickets with a known tag, with the tag's country and the region's code and country.
SELECT c.*, t.name AS tag, t.country AS tag_country, r.region_code, r.region_country
FROM (SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) = 1) c
JOIN tags t USING (tag_id)
LEFT JOIN (
  SELECT l.locality_id, a.code AS region_code, a.country AS region_country
  FROM localities l JOIN provinces p USING (province_id) JOIN geo_areas a ON a.area_id = p.region_id
) r USING (locality_id)
