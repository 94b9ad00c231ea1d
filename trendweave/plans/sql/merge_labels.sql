-- Tag labels by ordered rules: 'Pets' for Dog sitter and Cat sitter, then 'Sitters' for Dog sitter and Dog walking.
SELECT tag_id,
       CASE WHEN name IN ('Dog sitter', 'Cat sitter') THEN 'Pets'
            WHEN name IN ('Dog sitter', 'Dog walking') THEN 'Sitters'
            ELSE name END AS label
FROM tags
