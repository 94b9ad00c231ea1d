-- Monthly counts with 'Dog walking' and 'DOG SITTER' summed under 'Dog sitter' (exact names).
WITH c AS ({{_local_counts}})
SELECT CASE WHEN tag IN ('Dog sitter', 'Dog walking', 'DOG SITTER') THEN 'Dog sitter' ELSE tag END AS tag,
       region, year, month, sum(n_tickets)::BIGINT AS n_tickets
FROM c GROUP BY ALL
