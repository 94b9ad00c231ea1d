-- Overview: each option's share of the yearly means (mean of monthly means) per category, area and year,
-- rounded half-even; areas of the country without data get 0 for every option and every year of the nation.
WITH o AS ({{_options}}),
monthly AS (
  SELECT category_id, country, geo_code, option, year(date)::INT AS Year, month(date) AS m, avg(value) AS mm
  FROM o GROUP BY ALL
), yearly AS (
  SELECT category_id, country, geo_code, option, Year, avg(mm) AS v FROM monthly GROUP BY ALL
), shares AS (
  SELECT *, round_even(v / nullif(sum(v) OVER (PARTITION BY category_id, geo_code, Year), 0), 2) AS Distribution
  FROM yearly
), have AS (
  SELECT s.category_id, s.Year, a.name_en AS REGION, s.option, s.Distribution
  FROM shares s LEFT JOIN geo_areas a ON a.country = s.country AND a.code = s.geo_code
), cats AS (SELECT DISTINCT category_id, country FROM o),
empty_areas AS (
  SELECT c.category_id, a.name_en AS REGION FROM cats c JOIN geo_areas a ON a.country = c.country
  WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.category_id = c.category_id AND o.geo_code = a.code)
), nat_years AS (SELECT DISTINCT category_id, year(date)::INT AS Year FROM o WHERE geo_code = country),
opts AS (SELECT DISTINCT category_id, option FROM o)
SELECT * FROM have
UNION ALL
SELECT e.category_id, n.Year, e.REGION, p.option, 0.0
FROM empty_areas e JOIN nat_years n USING (category_id) JOIN opts p USING (category_id)
