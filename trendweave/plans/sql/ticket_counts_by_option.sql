-- Monthly tickets per region, tag and answer option (first matching phrase, else the text).
WITH cur AS (
  SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) = 1
), reg AS (
  SELECT l.locality_id, a.name_local AS region_name
  FROM localities l JOIN provinces p USING (province_id) JOIN geo_areas a ON a.area_id = p.region_id
)
SELECT year(c.status_new_at)::INT AS year, month(c.status_new_at)::INT AS month, r.region_name, t.name AS tag,
       CASE WHEN contains(lower(c.fields), 'weekly') OR contains(lower(c.fields), 'every two weeks') THEN 'weekly'
            WHEN contains(lower(c.fields), 'once') OR contains(lower(c.fields), 'une fois') THEN 'once'
            WHEN contains(lower(c.fields), 'monthly') THEN 'monthly'
            ELSE c.fields END AS option,
       count(*)::BIGINT AS n_tickets
FROM cur c JOIN tags t USING (tag_id) LEFT JOIN reg r USING (locality_id)
WHERE c.status_new_at >= TIMESTAMP '2018-01-01'
GROUP BY ALL
