-- Map report from the ticket routine's geo weights of BN: weight / 10 per tag and region, rows with nulls dropped.
WITH r AS ({{run_ticket_routine}})
SELECT * FROM (
  SELECT r.tag AS TAG, a.name_en AS REGION, r.value / 10.0 AS Score
  FROM r LEFT JOIN geo_areas a ON a.code = r.region_code
  WHERE r.kind = 'geo'
) WHERE TAG IS NOT NULL AND REGION IS NOT NULL AND Score IS NOT NULL
