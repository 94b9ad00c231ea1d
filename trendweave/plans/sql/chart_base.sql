-- Base chart rows of country BN: monthly mean / 100 per tag and area, null rows for missing regional series.
SELECT tag AS TAG, REGION, Year, Month, x, flag AS Country_chosen FROM ({{_chart_scaled}})
