-- Count table from 2018 to dense 0-100 series: regional series with at least 30 tickets on every observed
-- month (0 when missing) and national series summing the kept regions.
WITH c AS (SELECT * FROM ({{_local_counts}}) WHERE make_date(year, month, 1) >= DATE '2018-01-01'),
obs AS (SELECT DISTINCT year, month FROM c),
kept AS (SELECT * FROM c QUALIFY sum(n_tickets) OVER (PARTITION BY tag, region) >= 30),
series AS (SELECT DISTINCT tag, region FROM kept),
dense AS (
  SELECT s.tag, s.region, make_date(o.year, o.month, 1) AS date, coalesce(k.n_tickets, 0) AS n
  FROM series s JOIN obs o ON true LEFT JOIN kept k ON k.tag = s.tag AND k.region = s.region
                                                  AND k.year = o.year AND k.month = o.month
), nat AS (SELECT tag, date, sum(n) AS n FROM dense GROUP BY ALL)
SELECT tag, region, 'regional' AS kind, date, 100.0 * n / max(n) OVER (PARTITION BY tag, region) AS value FROM dense
UNION ALL
SELECT tag, NULL, 'national', date, 100.0 * n / nullif(max(n) OVER (PARTITION BY tag), 0) FROM nat
