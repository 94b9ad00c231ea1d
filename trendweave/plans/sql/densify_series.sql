-- Every (tag, region) count series on all observed years x observed months (after 2017, up to today), 0 for gaps.
WITH c AS ({{_local_counts}}),
series AS (SELECT DISTINCT tag, region FROM c),
grid AS (
  SELECT tag, region, make_date(year, month, 1) AS date, year, month FROM (
    SELECT tag, region, unnest((SELECT list(DISTINCT year) FROM c)) AS year FROM series
  ), (SELECT unnest((SELECT list(DISTINCT month) FROM c)) AS month)
)
SELECT g.tag, g.region, g.date, coalesce(c.n_tickets, 0)::BIGINT AS n_tickets
FROM grid g LEFT JOIN c USING (tag, region, year, month)
WHERE g.date > DATE '2017-12-31' AND g.date <= current_date
