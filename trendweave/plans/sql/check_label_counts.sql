-- Chart REGION frequencies against weights (BN's nation 1, its regions 2): labels whose count lies outside
-- [0.95, 1.05] x weight x the count of the rarest weighted label.
WITH chart AS ({{chart_data}}),
counts AS (SELECT REGION AS label, count(*) AS n_rows FROM chart WHERE REGION IS NOT NULL GROUP BY REGION),
weights AS (SELECT name_en AS label, CASE WHEN is_national THEN 1.0 ELSE 2.0 END AS w FROM geo_areas WHERE country = 'BN'),
c AS (SELECT label, n_rows, w FROM counts JOIN weights USING (label)),
rarest AS (SELECT min(n_rows) AS r FROM c)
SELECT 'REGION' AS "column", c.label, c.n_rows, c.w * rarest.r AS expected
FROM c, rarest
WHERE c.n_rows < (1 - 0.05) * (c.w * rarest.r) OR c.n_rows > (1 + 0.05) * (c.w * rarest.r)
