-- Tag names with every '/' replaced by '-', by ' ' and by ' o '.
SELECT tag_id, replace(name, '/', '-') AS name_dash, replace(name, '/', ' ') AS name_space,
       replace(name, '/', ' o ') AS name_or
FROM tags
