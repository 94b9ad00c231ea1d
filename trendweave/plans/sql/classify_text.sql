-- Answer label of every current ticket: the first of weekly, once, monthly with a phrase in the text
-- (ignoring case); other text is its own label, null stays null.
WITH cur AS (
  SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) = 1
)
SELECT ticket_id,
       CASE WHEN fields IS NULL THEN NULL
            WHEN contains(lower(fields), 'weekly') OR contains(lower(fields), 'every two weeks') THEN 'weekly'
            WHEN contains(lower(fields), 'once') OR contains(lower(fields), 'une fois') THEN 'once'
            WHEN contains(lower(fields), 'monthly') THEN 'monthly'
            ELSE fields END AS label
FROM cur
