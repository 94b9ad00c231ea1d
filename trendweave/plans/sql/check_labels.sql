-- Chart labels outside the allowed set (BN area names, months 0-11, flags 0 and 1), null read as NA, with counts.
WITH chart AS ({{chart_data}}),
vals AS (
  SELECT 'REGION' AS "column", coalesce(REGION, 'NA') AS value FROM chart
  UNION ALL SELECT 'Month', coalesce(Month::VARCHAR, 'NA') FROM chart
  UNION ALL SELECT 'Country_chosen', coalesce(Country_chosen::VARCHAR, 'NA') FROM chart
), allowed AS (
  SELECT 'REGION' AS "column", name_en AS value FROM geo_areas WHERE country = 'BN'
  UNION ALL SELECT 'Month', x::VARCHAR FROM range(12) t(x)
  UNION ALL SELECT 'Country_chosen', x::VARCHAR FROM range(2) t(x)
)
SELECT v."column", v.value, count(*)::BIGINT AS n_rows FROM vals v
WHERE NOT EXISTS (SELECT 1 FROM allowed a WHERE a."column" = v."column" AND a.value = v.value)
GROUP BY ALL
