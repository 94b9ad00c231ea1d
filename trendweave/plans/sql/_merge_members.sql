-- Areas at positions 1, 2 and 3 of each country, in that order, folding into the region country || '-X'.
SELECT country, code AS member_code, pos::INT AS member_pos, country || '-X' AS merged_code
FROM geo_areas WHERE pos IN (1, 2, 3)
