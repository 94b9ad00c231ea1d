-- Mapping rows whose trimmed keyword has no collected Time series in any area.
SELECT kwd_id, tag_id, tag, trim(keyword) AS keyword, country
FROM tag_keywords k
WHERE NOT EXISTS (SELECT 1 FROM interest_time i WHERE i.keyword = trim(k.keyword))
