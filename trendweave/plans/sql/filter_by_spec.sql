-- Current tickets with tag name matching (opened from 2020, country BN or OS, tag containing 'dog' or 'cat')
-- or (answers containing 'budget'); containment ignores case and null never matches.
WITH cur AS (
  SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) = 1
), named AS (
  SELECT c.*, t.name AS tag FROM cur c LEFT JOIN tags t USING (tag_id)
)
SELECT ticket_id, status_new_at, tag_id, tag, locality_id, fields, country, loaded_at FROM named
WHERE coalesce(status_new_at >= TIMESTAMP '2020-01-01' AND country IN ('BN', 'OS')
               AND (contains(lower(tag), 'dog') OR contains(lower(tag), 'cat')), false)
   OR coalesce(contains(lower(fields), 'budget'), false)
