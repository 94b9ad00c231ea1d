-- Monthly national counts per tag on 0-100, empty months inside the tag's span as zero.
WITH cur AS (
  SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) = 1
), c AS (
  SELECT c.tag_id, date_trunc('month', c.status_new_at)::DATE AS date, count(*) AS n
  FROM cur c JOIN tags t USING (tag_id)
  WHERE c.status_new_at >= TIMESTAMP '2018-01-01'
  GROUP BY ALL
), grid AS (
  SELECT tag_id, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date FROM c GROUP BY tag_id
), full_ AS (
  SELECT g.tag_id, g.date, coalesce(c.n, 0)::BIGINT AS n_tickets FROM grid g LEFT JOIN c USING (tag_id, date)
)
SELECT tag_id, date, n_tickets, 100.0 * n_tickets / max(n_tickets) OVER (PARTITION BY tag_id) AS index FROM full_
