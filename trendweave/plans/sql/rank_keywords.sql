-- Each tag's keywords by descending score (ties by the keyword number after the dash), five to a page.
WITH scores AS ({{keyword_scores}}),
named AS (SELECT s.*, k.tag FROM scores s JOIN tag_keywords k USING (kwd_id) WHERE k.tag IS NOT NULL),
ranked AS (
  SELECT tag, kwd_id, keyword, score,
         row_number() OVER (PARTITION BY tag ORDER BY score DESC,
                            TRY_CAST(regexp_extract(kwd_id, '-(\d+)$', 1) AS BIGINT) ASC NULLS FIRST,
                            kwd_id ASC NULLS FIRST)::INT AS rank
  FROM named
)
SELECT tag, kwd_id, keyword, score, rank, ((rank - 1) // 5 + 1)::INT AS page FROM ranked
