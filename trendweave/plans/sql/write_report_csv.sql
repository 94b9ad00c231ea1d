-- The map report written as CSV and read back equals the map report.
SELECT * FROM ({{map_from_chart}})
