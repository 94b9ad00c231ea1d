-- A saved and reloaded snapshot equals the monthly ticket counts it was taken of.
SELECT * FROM ({{ticket_counts_monthly}})
