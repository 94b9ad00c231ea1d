-- Tag-months of the chart with a national row whose flag-1 regional parts differ from the national value.
WITH chart AS ({{chart_data}}),
c AS (
  SELECT *, REGION IN (SELECT name_en FROM geo_areas WHERE is_national) AS is_nation FROM chart WHERE Country_chosen = 1
), g AS (
  SELECT TAG, Year, Month, coalesce(sum("Index") FILTER (WHERE NOT is_nation), 0.0) AS regional_sum,
         coalesce(max("Index") FILTER (WHERE is_nation), 0.0) AS national, bool_or(is_nation) AS has_nat
  FROM c GROUP BY ALL
)
SELECT TAG, Year, Month, regional_sum, national FROM g WHERE has_nat AND abs(regional_sum - national) > 1e-6
