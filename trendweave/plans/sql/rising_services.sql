-- Services with at least 30 tickets in the year before, ranked by growth per region and nation.
WITH cur AS ({{_current_areas}}),
n AS (
  SELECT tag_id, geo_code, year(status_new_at)::INT AS year, count(*) AS n
  FROM (SELECT *, tag_country AS geo_code FROM cur UNION ALL SELECT *, region_code FROM cur WHERE region_code IS NOT NULL) GROUP BY ALL
), both_years AS (
  SELECT b.geo_code, (b.year + 1)::INT AS year, b.tag_id, b.n AS n_before, coalesce(a.n, 0) AS n_tickets
  FROM n b LEFT JOIN n a ON a.tag_id = b.tag_id AND a.geo_code = b.geo_code AND a.year = b.year + 1
  WHERE b.n >= 30 AND b.year BETWEEN 2018 AND 2021
)
SELECT *, n_tickets / n_before AS growth,
       row_number() OVER (PARTITION BY geo_code, year ORDER BY n_tickets / n_before DESC, tag_id) AS rank
FROM both_years
