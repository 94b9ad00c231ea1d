-- The completed counts chart with a (tag, region) set to null everywhere when any of its indices is null.
WITH g AS ({{complete_chart_grid}})
SELECT TAG, REGION, Year, Month, No_of_tickets,
       CASE WHEN bool_or("Index" IS NULL) OVER (PARTITION BY TAG, REGION) THEN NULL ELSE "Index" END AS "Index",
       Country_chosen
FROM g
