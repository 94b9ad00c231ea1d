-- Per tag and year of the national ticket index: peak and trough months, values and ratio.
WITH cur AS (
  SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) = 1
), c AS (
  SELECT c.tag_id, date_trunc('month', c.status_new_at)::DATE AS date, count(*) AS n
  FROM cur c JOIN tags t USING (tag_id) WHERE c.status_new_at >= TIMESTAMP '2018-01-01' GROUP BY ALL
), grid AS (
  SELECT tag_id, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date FROM c GROUP BY tag_id
), idx AS (
  SELECT g.tag_id, g.date, 100.0 * coalesce(c.n, 0) / max(coalesce(c.n, 0)) OVER (PARTITION BY g.tag_id) AS v
  FROM grid g LEFT JOIN c USING (tag_id, date)
), hi AS (
  SELECT tag_id, year(date)::INT AS year, month(date)::INT AS m, v FROM idx
  QUALIFY row_number() OVER (PARTITION BY tag_id, year(date) ORDER BY v DESC, date) = 1
), lo AS (
  SELECT tag_id, year(date)::INT AS year, month(date)::INT AS m, v FROM idx
  QUALIFY row_number() OVER (PARTITION BY tag_id, year(date) ORDER BY v, date) = 1
)
SELECT tag_id, year, hi.m AS max_month, lo.m AS min_month, hi.v AS max, lo.v AS min,
       CASE WHEN lo.v = 0 THEN hi.v ELSE hi.v / lo.v END AS ratio
FROM hi JOIN lo USING (tag_id, year)
