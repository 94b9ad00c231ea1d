-- Monthly ticket counts with months 1-12 moved to 0-11.
SELECT year, CASE WHEN month BETWEEN 1 AND 12 THEN month - 1 ELSE month END AS month, region_name, tag_name, n_tickets
FROM ({{ticket_counts_monthly}})
