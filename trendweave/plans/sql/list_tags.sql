-- One row per country and exact tag name with its smallest id and the number of ids.
SELECT country, name, min(tag_id) AS tag_id, count(*)::BIGINT AS n_ids FROM tags GROUP BY country, name
