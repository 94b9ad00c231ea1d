-- Regional, national, geo and adjusted indices of country BN from 2018.
WITH cur AS (
  SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) = 1
), reg AS (
  SELECT l.locality_id, a.code AS region_code
  FROM localities l JOIN provinces p USING (province_id) JOIN geo_areas a ON a.area_id = p.region_id
), base AS (
  SELECT c.tag_id, t.name AS tag, r.region_code, date_trunc('month', c.status_new_at)::DATE AS date
  FROM cur c JOIN tags t ON t.tag_id = c.tag_id AND t.country = 'BN' LEFT JOIN reg r USING (locality_id)
  WHERE c.country = 'BN' AND c.status_new_at >= TIMESTAMP '2018-01-01'
), c AS (SELECT tag_id, tag, region_code, date, count(*) AS c FROM base GROUP BY ALL),
regional AS (
  SELECT tag_id, tag, region_code, 'regional' AS kind, date,
         100.0 * c / max(c) OVER (PARTITION BY tag_id, region_code) AS value
  FROM c WHERE region_code IS NOT NULL
), n AS (SELECT tag_id, tag, date, sum(c) AS n FROM c GROUP BY ALL),
grid AS (SELECT tag_id, tag, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date FROM n GROUP BY tag_id, tag),
national AS (
  SELECT g.tag_id, g.tag, NULL::VARCHAR AS region_code, 'national' AS kind, g.date,
         100.0 * coalesce(n.n, 0) / max(coalesce(n.n, 0)) OVER (PARTITION BY g.tag_id) AS value
  FROM grid g LEFT JOIN n USING (tag_id, tag, date)
), pr AS (
  SELECT tag_id, tag, region_code, sum(c) AS n FROM c WHERE region_code IS NOT NULL GROUP BY ALL
), sh AS (SELECT *, n / sum(n) OVER (PARTITION BY region_code) AS share FROM pr),
geo AS (
  SELECT tag_id, tag, region_code, 'geo' AS kind, NULL::DATE AS date,
         100.0 * share / max(share) OVER (PARTITION BY tag_id) AS value
  FROM sh
), adjusted AS (
  SELECT r.tag_id, r.tag, r.region_code, 'adjusted' AS kind, r.date, r.value * g.value / 100.0 AS value
  FROM regional r JOIN geo g USING (tag_id, region_code)
)
SELECT * FROM regional UNION ALL SELECT * FROM national UNION ALL SELECT * FROM geo UNION ALL SELECT * FROM adjusted
