-- Regional and national rows of the BN ticket routine appended by column name (national rows have no region).
WITH r AS ({{run_ticket_routine}})
SELECT tag_id, tag, region_code, kind, date, value FROM r WHERE kind = 'regional'
UNION ALL
SELECT tag_id, tag, NULL, kind, date, value FROM r WHERE kind = 'national'
