-- Chart rows of country BN before the flag-1 parts: x per tag, area and month, and xs = x / max x per (tag, flag).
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
  SELECT tag_id, tag, region_code, date, 100.0 * c / max(c) OVER (PARTITION BY tag_id, region_code) AS value
  FROM c WHERE region_code IS NOT NULL
), n AS (SELECT tag_id, tag, date, sum(c) AS n FROM c GROUP BY ALL),
grid AS (SELECT tag_id, tag, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date FROM n GROUP BY tag_id, tag),
national AS (
  SELECT g.tag_id, g.tag, g.date, 100.0 * coalesce(n.n, 0) / max(coalesce(n.n, 0)) OVER (PARTITION BY g.tag_id) AS value
  FROM grid g LEFT JOIN n USING (tag_id, tag, date)
), pr AS (SELECT tag_id, region_code, sum(c) AS n FROM c WHERE region_code IS NOT NULL GROUP BY ALL),
sh AS (SELECT *, n / sum(n) OVER (PARTITION BY region_code) AS share FROM pr),
geo AS (SELECT tag_id, region_code, 100.0 * share / max(share) OVER (PARTITION BY tag_id) AS w FROM sh),
adjusted AS (
  SELECT r.tag_id, r.tag, r.region_code, r.date, r.value * g.w / 100.0 AS value
  FROM regional r JOIN geo g USING (tag_id, region_code)
), ok AS (SELECT tag_id FROM adjusted GROUP BY tag_id HAVING count(DISTINCT region_code) >= 5),
areas AS (SELECT code, name_en, is_national FROM geo_areas WHERE country = 'BN'),
x0 AS (
  SELECT a.tag_id, a.tag, ar.name_en AS REGION, year(a.date)::INT AS Year, (month(a.date) - 1)::INT AS Month,
         avg(a.value) / 100.0 AS x, 0 AS flag
  FROM adjusted a JOIN ok USING (tag_id) JOIN areas ar ON ar.code = a.region_code
  WHERE year(a.date) >= 2019 GROUP BY ALL
), x1 AS (
  SELECT n.tag_id, n.tag, (SELECT name_en FROM areas WHERE is_national) AS REGION, year(n.date)::INT AS Year,
         (month(n.date) - 1)::INT AS Month, avg(n.value) / 100.0 AS x, 1 AS flag
  FROM national n JOIN ok USING (tag_id) WHERE year(n.date) >= 2019 GROUP BY ALL
), months AS (SELECT DISTINCT tag_id, tag, Year, Month FROM (SELECT tag_id, tag, Year, Month FROM x0 UNION ALL SELECT tag_id, tag, Year, Month FROM x1)),
missing AS (
  SELECT m.tag_id, m.tag, ar.name_en AS REGION, m.Year, m.Month, NULL::DOUBLE AS x, 0 AS flag
  FROM months m JOIN areas ar ON NOT ar.is_national
  WHERE NOT EXISTS (SELECT 1 FROM x0 WHERE x0.tag_id = m.tag_id AND x0.REGION = ar.name_en)
), allx AS (SELECT * FROM x0 UNION ALL SELECT * FROM x1 UNION ALL SELECT * FROM missing),
scaled AS (SELECT *, x / nullif(max(x) OVER (PARTITION BY tag_id, flag), 0) AS xs FROM allx)
SELECT * FROM scaled
