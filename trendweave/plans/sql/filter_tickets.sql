-- Current tickets from 2018 selected by the smallest and largest tag id, and by tag names containing 'sitter'.
WITH cur AS (
  SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) = 1
), ids AS (SELECT min(tag_id) AS tag_id FROM tags UNION SELECT max(tag_id) FROM tags)
SELECT 'ids' AS setting, ticket_id, tag_id, status_new_at
FROM cur WHERE status_new_at >= TIMESTAMP '2018-01-01' AND tag_id IN (SELECT tag_id FROM ids)
UNION ALL
SELECT 'names', c.ticket_id, c.tag_id, c.status_new_at
FROM cur c JOIN tags t USING (tag_id)
WHERE c.status_new_at >= TIMESTAMP '2018-01-01' AND contains(strip_accents(lower(t.name)), 'sitter')
