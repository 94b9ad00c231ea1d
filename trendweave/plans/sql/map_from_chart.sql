-- Map report of 2021: summed chart index per (tag, region) on 0-10 against the tag's largest sum.
WITH chart AS ({{chart_data}}),
kept AS (
  SELECT * FROM chart
  WHERE Year = 2021
    AND (Country_chosen = 0
         OR (Country_chosen = 1 AND REGION IN (SELECT name_en FROM geo_areas WHERE is_national)))
),
sums AS (SELECT TAG, REGION, coalesce(sum("Index"), 0.0) AS s FROM kept GROUP BY TAG, REGION)
SELECT TAG, REGION, 10.0 * s / nullif(max(s) OVER (PARTITION BY TAG), 0) AS Score FROM sums
