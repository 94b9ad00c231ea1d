-- Answer options (weekly, once, monthly) of BN tickets of tags naming 'dog' on one 0-100 scale per region and
-- nationally ('BN'); every observed (region, month) gets all three options, 0 when absent.
WITH cur AS (
  SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) = 1
), reg AS (
  SELECT l.locality_id, a.code AS region_code
  FROM localities l JOIN provinces p USING (province_id) JOIN geo_areas a ON a.area_id = p.region_id
), t AS (
  SELECT r.region_code, date_trunc('month', c.status_new_at)::DATE AS date,
         CASE WHEN contains(lower(c.fields), 'weekly') OR contains(lower(c.fields), 'every two weeks') THEN 'weekly'
              WHEN contains(lower(c.fields), 'once') OR contains(lower(c.fields), 'une fois') THEN 'once'
              WHEN contains(lower(c.fields), 'monthly') THEN 'monthly' END AS option
  FROM cur c JOIN tags tg USING (tag_id) LEFT JOIN reg r USING (locality_id)
  WHERE c.country = 'BN' AND contains(lower(tg.name), 'dog') AND c.status_new_at >= TIMESTAMP '2018-01-01'
), counts AS (
  SELECT region_code, option, date, count(*) AS n FROM t WHERE option IS NOT NULL AND region_code IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'BN', option, date, count(*) FROM t WHERE option IS NOT NULL GROUP BY ALL
), grid AS (
  SELECT o.region_code, o.date, x.option
  FROM (SELECT DISTINCT region_code, date FROM counts) o JOIN (VALUES ('weekly'), ('once'), ('monthly')) x(option) ON true
), dense AS (
  SELECT g.region_code, g.option, g.date, coalesce(c.n, 0)::BIGINT AS n_tickets
  FROM grid g LEFT JOIN counts c USING (region_code, option, date)
)
SELECT region_code, option, date, n_tickets,
       100.0 * n_tickets / nullif(max(n_tickets) OVER (PARTITION BY region_code), 0) AS "index"
FROM dense
