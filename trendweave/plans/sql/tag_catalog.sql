-- Catalogue of country BN: every service with its tags and the businesses offering it.
SELECT t.tag_id, t.name AS tag_name, s.service_id, s.name AS service_name, b.business_id, b.name AS bc_name,
       b.elite_keywords, b.top_keywords
FROM services s
LEFT JOIN (SELECT * FROM tags WHERE country = 'BN') t ON t.service_id = s.service_id
LEFT JOIN business_services bs ON bs.service_id = s.service_id
LEFT JOIN businesses b ON b.business_id = bs.business_id
