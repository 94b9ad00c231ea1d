-- Monthly counts as published on 1 July 2022 and as they are now, where the two differ.
WITH regions AS (
  SELECT l.locality_id, a.code AS region_code
  FROM localities l LEFT JOIN provinces p USING (province_id) LEFT JOIN geo_areas a ON a.area_id = p.region_id
), now_rows AS (
  SELECT DISTINCT * FROM tickets QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY ticket_id)
), published_rows AS (
  SELECT DISTINCT * FROM tickets WHERE loaded_at < TIMESTAMP '2022-07-01'
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY ticket_id)
), both_rows AS (
  SELECT country, tag_id, locality_id, status_new_at, 1 AS is_now, 0 AS is_published,
         (ticket_id NOT IN (SELECT ticket_id FROM published_rows))::INT AS is_late FROM now_rows
  UNION ALL
  SELECT country, tag_id, locality_id, status_new_at, 0, 1, 0 FROM published_rows
)
SELECT country, tag_id, region_code, date_trunc('month', status_new_at)::DATE AS month,
       sum(is_published)::BIGINT AS n_published, sum(is_now)::BIGINT AS n_now, sum(is_late)::BIGINT AS n_late
FROM both_rows LEFT JOIN regions USING (locality_id)
WHERE status_new_at < TIMESTAMP '2022-07-01'
GROUP BY ALL HAVING sum(is_published) <> sum(is_now)
