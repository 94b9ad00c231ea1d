-- Share of each answer among the tickets of a tag, area and year that answer the question.
WITH cur AS ({{_current_areas}}),
pieces AS (
  SELECT ticket_id, tag_id, tag_country, region_code, year(status_new_at)::INT AS year, unnest(regexp_split_to_array(fields, '[|;]')) AS piece
  FROM cur WHERE fields IS NOT NULL
), pairs AS (
  SELECT DISTINCT ticket_id, tag_id, tag_country, region_code, year, lower(trim(split_part(piece, ':', 1))) AS question,
         lower(trim(substr(piece, strpos(piece, ':') + 1))) AS answer
  FROM pieces WHERE contains(piece, ':')
), placed AS (
  SELECT ticket_id, tag_id, unnest([tag_country, region_code]) AS geo_code, year, question, answer FROM pairs WHERE question <> '' AND answer <> ''
), asked AS (SELECT tag_id, geo_code, year, question, count(DISTINCT ticket_id) AS n FROM placed GROUP BY ALL)
SELECT tag_id, geo_code, year, question, answer, count(*) AS n_tickets, count(*) / any_value(n) AS share
FROM placed JOIN asked USING (tag_id, geo_code, year, question) WHERE geo_code IS NOT NULL GROUP BY tag_id, geo_code, year, question, answer
