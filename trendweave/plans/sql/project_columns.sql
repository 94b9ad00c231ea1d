-- Geo vectors with the reported area name renamed to region and the fetch time dropped.
SELECT keyword, country, geo_name AS region, geo_code, value FROM interest_geo
