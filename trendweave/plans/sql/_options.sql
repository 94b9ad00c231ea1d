-- Stitched series of each option's standing keyword: the best national mean, ties by keyword; a lone keyword
-- stands without comparison; several without a national value drop the option. Keeps the country.
WITH st AS ({{_stitched}}),
kw AS (
  SELECT category_id, option, keyword, avg(value) FILTER (WHERE geo_code = country) AS nat_mean
  FROM st GROUP BY ALL
), best AS (
  SELECT category_id, option, keyword FROM kw WHERE nat_mean IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY category_id, option ORDER BY nat_mean DESC, keyword) = 1
), opt AS (
  SELECT category_id, option, count(*) AS n_kw, min(keyword) AS only FROM kw GROUP BY ALL
), standing AS (
  SELECT o.category_id, o.option, CASE WHEN o.n_kw = 1 THEN o.only ELSE b.keyword END AS keyword
  FROM opt o LEFT JOIN best b USING (category_id, option)
)
SELECT st.* FROM st JOIN standing s USING (category_id, option, keyword)
