-- Monthly ticket counts without the rows of the local names of BN's areas at positions 1 and 2 (null kept).
SELECT * FROM ({{ticket_counts_monthly}}) c
WHERE c.region_name IS NULL
   OR c.region_name NOT IN (SELECT name_local FROM geo_areas WHERE country = 'BN' AND pos IN (1, 2) AND name_local IS NOT NULL)
