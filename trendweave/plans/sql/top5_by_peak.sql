-- Top five national options per category and year by their highest monthly mean, with the 0-based peak and
-- trough months (earliest on ties) and peak / trough (peak when the trough is 0) rounded to 2 then 1 places.
WITH o AS ({{_options}}),
monthly AS (
  SELECT category_id, country, option, year(date)::INT AS year, (month(date) - 1)::INT AS m, avg(value) AS mm
  FROM o WHERE geo_code = country GROUP BY ALL HAVING avg(value) IS NOT NULL
), g0 AS (
  SELECT category_id, country, option, year, max(mm) AS peak, min(mm) AS low FROM monthly GROUP BY ALL
), g AS (
  SELECT x.category_id, x.country, x.option, x.year, g0.peak, g0.low,
         min(x.m) FILTER (WHERE x.mm = g0.peak) AS hi_m, min(x.m) FILTER (WHERE x.mm = g0.low) AS lo_m
  FROM monthly x JOIN g0 USING (category_id, country, option, year) GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_id, year ORDER BY peak DESC, option ASC)::INT AS Rank FROM g
  QUALIFY Rank <= 5
)
SELECT r.category_id, a.name_en AS REGION, r.option AS TAG, r.year, r.Rank, r.hi_m AS "Max", r.lo_m AS "Min",
       round_even(round_even(CASE WHEN r.low = 0 THEN r.peak ELSE r.peak / r.low END, 2), 1) AS Demand_factor_max_to_min
FROM ranked r LEFT JOIN (SELECT country, name_en FROM geo_areas WHERE is_national) a USING (country)
