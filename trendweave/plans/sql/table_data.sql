-- Table report: each month's share of its (tag, region, year) index, over flag-0 regions and national rows.
WITH chart AS ({{chart_data}}),
kept AS (
  SELECT * FROM chart
  WHERE Country_chosen = 0
     OR (Country_chosen = 1 AND REGION IN (SELECT name_en FROM geo_areas WHERE is_national))
)
SELECT TAG, REGION, Year, Month,
       "Index" / nullif(sum("Index") OVER (PARTITION BY TAG, REGION, Year), 0) AS Distribution_of_tickets,
       Country_chosen
FROM kept
