-- Series written by partition (and one tag rewritten) read back equal the keyword rollup.
SELECT tag_id, geo_code, kind, date, value FROM ({{keyword_rollup}})
