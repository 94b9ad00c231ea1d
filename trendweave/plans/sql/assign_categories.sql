-- Monthly ticket counts attached to 'pets' (names with 'dog' or 'cat') and 'care' (names with 'sitter'),
-- once per matching category, ignoring case.
WITH c AS ({{ticket_counts_monthly}})
SELECT 'pets' AS category, * FROM c WHERE contains(lower(tag_name), 'dog') OR contains(lower(tag_name), 'cat')
UNION ALL
SELECT 'care', * FROM c WHERE contains(lower(tag_name), 'sitter')
