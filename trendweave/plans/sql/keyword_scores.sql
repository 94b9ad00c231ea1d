-- Mapping rows scored by the mean of the keyword's latest regional interest (-1 without data) times its length.
WITH g AS (
  SELECT * REPLACE (trim(keyword) AS keyword) FROM interest_geo
), cur AS (
  SELECT * FROM g QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY keyword)
), means AS (
  SELECT keyword, avg(value) AS mean FROM cur GROUP BY keyword
)
SELECT k.kwd_id, k.tag_id, trim(k.keyword) AS keyword, coalesce(m.mean, -1.0) AS mean,
       coalesce(m.mean, -1.0) * length(trim(k.keyword)) AS score
FROM tag_keywords k LEFT JOIN means m ON m.keyword = trim(k.keyword)
