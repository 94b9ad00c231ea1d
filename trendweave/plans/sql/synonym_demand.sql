-- Regional, national, geo and adjusted indices of all countries from 2018, tags of one country and service taken as one.
WITH cur AS (
  SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) = 1
), reg AS (
  SELECT l.locality_id, a.code AS region_code
  FROM localities l JOIN provinces p USING (province_id) JOIN geo_areas a ON a.area_id = p.region_id
), firsts AS (SELECT country, service_id, min(tag_id) AS tag_id FROM tags WHERE service_id IS NOT NULL GROUP BY ALL),
merged AS (
  SELECT t.tag_id AS old_id, m.tag_id, m.name AS tag
  FROM tags t LEFT JOIN firsts f USING (country, service_id) JOIN tags m ON m.tag_id = coalesce(f.tag_id, t.tag_id)
), base AS (
  SELECT m.tag_id, m.tag, r.region_code, date_trunc('month', c.status_new_at)::DATE AS date
  FROM cur c JOIN merged m ON m.old_id = c.tag_id LEFT JOIN reg r USING (locality_id)
  WHERE c.status_new_at >= TIMESTAMP '2018-01-01'
), c AS (SELECT tag_id, tag, region_code, date, count(*) AS c FROM base GROUP BY ALL),
regional AS (
  SELECT tag_id, tag, region_code, date, 100.0 * c / max(c) OVER (PARTITION BY tag_id, region_code) AS value
  FROM c WHERE region_code IS NOT NULL
), n AS (SELECT tag_id, tag, date, sum(c) AS n FROM c GROUP BY ALL),
grid AS (SELECT tag_id, tag, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date FROM n GROUP BY tag_id, tag),
sh AS (
  SELECT tag_id, tag, region_code, sum(c) / sum(sum(c)) OVER (PARTITION BY region_code) AS share
  FROM c WHERE region_code IS NOT NULL GROUP BY tag_id, tag, region_code
), geo AS (SELECT tag_id, tag, region_code, 100.0 * share / max(share) OVER (PARTITION BY tag_id) AS value FROM sh)
SELECT tag_id, tag, region_code, 'regional' AS kind, date, value FROM regional
UNION ALL
SELECT tag_id, tag, NULL, 'national', date, 100.0 * coalesce(n, 0) / max(n) OVER (PARTITION BY tag_id)
FROM grid LEFT JOIN n USING (tag_id, tag, date)
UNION ALL SELECT tag_id, tag, region_code, 'geo', NULL::DATE, value FROM geo
UNION ALL
SELECT r.tag_id, r.tag, r.region_code, 'adjusted', r.date, r.value * g.value / 100.0
FROM regional r JOIN geo g USING (tag_id, region_code)
