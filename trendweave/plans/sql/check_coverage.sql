-- Per tag of the BN routine: regions with an adjusted series, whether they reach 5, and the chart months
-- with more than one national row for the tag's name.
WITH r AS ({{run_ticket_routine}}),
chart AS ({{chart_data}}),
tags_ AS (SELECT DISTINCT tag_id, tag FROM r),
cov AS (SELECT tag_id, count(DISTINCT region_code) AS n FROM r WHERE kind = 'adjusted' GROUP BY tag_id),
nat AS (
  SELECT TAG, Year, Month FROM chart
  WHERE Country_chosen = 1 AND REGION IN (SELECT name_en FROM geo_areas WHERE is_national)
  GROUP BY ALL HAVING count(*) > 1
), dups AS (SELECT TAG AS tag, count(*) AS d FROM nat GROUP BY TAG)
SELECT t.tag_id, coalesce(c.n, 0)::BIGINT AS n_adjusted, coalesce(c.n, 0) >= 5 AS enough,
       coalesce(d.d, 0)::BIGINT AS dup_national
FROM tags_ t LEFT JOIN cov c USING (tag_id) LEFT JOIN dups d ON d.tag = t.tag
