-- BN tags with at least 5 adjusted regional series whose names contain 'dog' or 'wedding' (ignoring case).
WITH r AS ({{run_ticket_routine}}),
cov AS (SELECT tag_id, tag, count(DISTINCT region_code) AS n_regions FROM r WHERE kind = 'adjusted' GROUP BY tag_id, tag)
SELECT tag_id, tag, n_regions FROM cov
WHERE n_regions >= 5
  AND tag IN (SELECT name FROM tags WHERE country = 'BN' AND (contains(lower(name), 'dog') OR contains(lower(name), 'wedding')))
