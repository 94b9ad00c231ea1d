-- Ten current tickets of tags naming 'dog' that carry answers: smallest ticket ids, with tag name and answers.
WITH cur AS (
  SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) = 1
)
SELECT c.ticket_id, t.name AS tag, c.fields
FROM cur c JOIN tags t USING (tag_id)
WHERE contains(lower(t.name), 'dog') AND c.fields IS NOT NULL
ORDER BY c.ticket_id LIMIT 10
