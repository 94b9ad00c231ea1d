-- The counts chart completed with zero rows: every tag gets every observed month, region (flags 0 and 1)
-- and the nation (flag 1).
WITH chart AS ({{chart_from_counts}}),
nation AS (SELECT min(name_en) AS name FROM geo_areas WHERE country = 'BN' AND is_national),
months AS (SELECT DISTINCT Year, Month FROM chart),
regions AS (SELECT DISTINCT REGION FROM chart WHERE REGION <> (SELECT name FROM nation)),
tags_ AS (SELECT DISTINCT TAG FROM chart),
grid AS (
  SELECT t.TAG, r.REGION, m.Year, m.Month, f.flag AS Country_chosen
  FROM tags_ t JOIN months m ON true JOIN regions r ON true JOIN (VALUES (0), (1)) f(flag) ON true
  UNION ALL
  SELECT t.TAG, (SELECT name FROM nation), m.Year, m.Month, 1 FROM tags_ t JOIN months m ON true
)
SELECT TAG, REGION, Year, Month, No_of_tickets, "Index", Country_chosen FROM chart
UNION ALL
SELECT g.TAG, g.REGION, g.Year, g.Month, 0::BIGINT, 0.0, g.Country_chosen FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM chart c WHERE c.TAG = g.TAG AND c.REGION = g.REGION AND c.Year = g.Year
                  AND c.Month = g.Month AND c.Country_chosen = g.Country_chosen)
