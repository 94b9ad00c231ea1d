-- Tag Time series: mean of the present keywords per area and date, peak 100, rounded half-even.
WITH it AS (
  SELECT * REPLACE (trim(keyword) AS keyword) FROM interest_time
), cur AS (
  SELECT * FROM it QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY keyword, geo_code)
), kt AS (
  SELECT DISTINCT tag_id, tag, trim(keyword) AS keyword FROM tag_keywords WHERE tag IS NOT NULL
), m AS (
  SELECT kt.tag_id, kt.tag, cur.geo_code, cur.date, avg(cur.value) AS m FROM cur JOIN kt USING (keyword) GROUP BY ALL
)
SELECT tag_id, tag, geo_code, date,
       coalesce(round_even(m / nullif(max(m) OVER (PARTITION BY tag_id, geo_code), 0) * 100.0, 0), 0) AS value
FROM m
