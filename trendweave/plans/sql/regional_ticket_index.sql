-- Monthly counts per tag and region code on 0-100 against the series' busiest month.
WITH cur AS (
  SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) = 1
), reg AS (
  SELECT l.locality_id, a.code AS region_code
  FROM localities l JOIN provinces p USING (province_id) JOIN geo_areas a ON a.area_id = p.region_id
), c AS (
  SELECT c.tag_id, r.region_code, date_trunc('month', c.status_new_at)::DATE AS date, count(*) AS c
  FROM cur c JOIN tags t USING (tag_id) JOIN reg r USING (locality_id)
  WHERE c.status_new_at >= TIMESTAMP '2018-01-01'
  GROUP BY ALL
)
SELECT tag_id, region_code, date, 100.0 * c / max(c) OVER (PARTITION BY tag_id, region_code) AS index FROM c
