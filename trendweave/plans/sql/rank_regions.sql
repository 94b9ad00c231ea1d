-- Each keyword's regions by descending geo value, ties by region code, ranked from 1.
WITH pts AS ({{_geo_points}})
SELECT keyword, region_code, value,
       row_number() OVER (PARTITION BY keyword ORDER BY value DESC, region_code ASC)::INT AS rank
FROM pts WHERE value IS NOT NULL
