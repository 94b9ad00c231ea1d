-- Correlation of monthly search interest with tickets 0 to 3 months later, per tag and area.
WITH interest AS (
  SELECT tag_id, geo_code, date_trunc('month', date)::DATE AS month, avg(value) AS x
  FROM ({{keywords_to_tag_time}}) GROUP BY ALL
), now_rows AS (
  SELECT DISTINCT * FROM tickets QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY ticket_id)
), placed AS (
  SELECT t.tag_id, a.code, date_trunc('month', t.status_new_at)::DATE AS later
  FROM now_rows t LEFT JOIN localities USING (locality_id) LEFT JOIN provinces p USING (province_id)
  LEFT JOIN geo_areas a ON a.area_id = p.region_id
), per_region AS (
  SELECT tag_id, code, later, count(*) AS n FROM placed GROUP BY ALL
), per_tag AS (
  SELECT tag_id, later, count(*) AS n FROM placed GROUP BY ALL
), paired AS (
  SELECT i.tag_id, i.geo_code, i.month, lag, i.x, i.month + to_months(lag) AS later,
         coalesce(CASE WHEN g.is_national THEN n.n ELSE r.n END, 0) AS y
  FROM interest i CROSS JOIN (SELECT unnest([0, 1, 2, 3])::INT AS lag) LEFT JOIN geo_areas g ON g.code = i.geo_code
  LEFT JOIN per_region r ON r.tag_id = i.tag_id AND r.code = i.geo_code AND r.later = i.month + to_months(lag)
  LEFT JOIN per_tag n ON n.tag_id = i.tag_id AND n.later = i.month + to_months(lag)
), fits AS (
  SELECT tag_id, geo_code, lag, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
  FROM paired WHERE later <= DATE '2022-12-01' GROUP BY ALL
), best AS (
  SELECT *, max(r) OVER (PARTITION BY tag_id, geo_code) AS top FROM fits
), months AS (
  SELECT tag_id, geo_code, count(*) AS n_months FROM interest GROUP BY ALL
)
SELECT m.tag_id, m.geo_code, m.n_months, max(r) FILTER (lag = 0) AS r_same,
       min(lag) FILTER (r >= top - 1e-9) AS best_lag, arg_min(r, lag) FILTER (r >= top - 1e-9) AS best_r
FROM months m LEFT JOIN best USING (tag_id, geo_code) GROUP BY ALL
