-- BN tags naming 'dog' or 'cat' (category 'pets') on one 0-100 scale per region and nationally ('BN'):
-- every tag gets each month observed in the region, 0 when absent.
WITH cur AS (
  SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) = 1
), reg AS (
  SELECT l.locality_id, a.code AS region_code
  FROM localities l JOIN provinces p USING (province_id) JOIN geo_areas a ON a.area_id = p.region_id
), cats AS (
  SELECT 'pets' AS category, tag_id FROM tags
  WHERE country = 'BN' AND (contains(lower(name), 'dog') OR contains(lower(name), 'cat'))
), t AS (
  SELECT k.category, c.tag_id, r.region_code, date_trunc('month', c.status_new_at)::DATE AS date
  FROM cur c JOIN cats k USING (tag_id) LEFT JOIN reg r USING (locality_id)
  WHERE c.status_new_at >= TIMESTAMP '2018-01-01'
), counts AS (
  SELECT category, region_code, tag_id, date, count(*) AS n FROM t WHERE region_code IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT category, 'BN', tag_id, date, count(*) FROM t GROUP BY ALL
), observed AS (SELECT DISTINCT category, region_code, date FROM counts),
dense AS (
  SELECT o.category, o.region_code, k.tag_id, o.date, coalesce(c.n, 0)::BIGINT AS n_tickets
  FROM observed o JOIN cats k USING (category)
  LEFT JOIN counts c ON c.category = o.category AND c.region_code = o.region_code AND c.tag_id = k.tag_id
                    AND c.date = o.date
)
SELECT category, region_code, tag_id, date, n_tickets,
       100.0 * n_tickets / nullif(max(n_tickets) OVER (PARTITION BY category, region_code), 0) AS "index"
FROM dense
