-- BN catalogue rows whose names or keyword lists contain 'dog', 'Wedding' or 'ö' ignoring case and accents,
-- or whose tag is BN's smallest tag id.
WITH cat AS ({{tag_catalog}}),
f AS (
  SELECT *, list_transform([tag_name, service_name, bc_name, elite_keywords, top_keywords],
                           lambda x: strip_accents(lower(x))) AS texts
  FROM cat
)
SELECT tag_id, tag_name, service_id, service_name, business_id, bc_name, elite_keywords, top_keywords FROM f
WHERE list_bool_or(list_transform(texts, lambda x: coalesce(contains(x, 'dog') OR contains(x, 'wedding') OR contains(x, 'o'), false)))
   OR tag_id = (SELECT min(tag_id) FROM tags WHERE country = 'BN')
