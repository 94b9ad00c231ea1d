-- Main report: the option with the highest overview share per category, region and year (ties by option text);
-- option and share only when the share is above 0.
WITH ov AS ({{category_overview}}),
g AS (SELECT DISTINCT category_id, Year, REGION FROM ov),
w AS (
  SELECT category_id, Year, REGION, option, Distribution FROM ov WHERE Distribution IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY category_id, Year, REGION ORDER BY Distribution DESC, option) = 1
),
types AS (SELECT DISTINCT category_id, category AS Type FROM ({{_options}}))
SELECT g.category_id, g.Year, g.REGION, t.Type,
       CASE WHEN w.Distribution > 0 THEN w.option END AS sub_type,
       CASE WHEN w.Distribution > 0 THEN w.Distribution END AS Percentage
FROM g
LEFT JOIN w ON w.category_id = g.category_id AND w.Year = g.Year AND w.REGION IS NOT DISTINCT FROM g.REGION
LEFT JOIN types t ON t.category_id = g.category_id
