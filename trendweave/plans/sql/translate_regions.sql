-- Reported area names to region codes and English names of the same country (local name first); unknown names pass.
SELECT g.keyword, g.geo_name, g.fetched_at,
       coalesce((SELECT min(a.code) FROM geo_areas a WHERE a.country = g.country AND a.name_local = g.geo_name),
                (SELECT min(a.code) FROM geo_areas a WHERE a.country = g.country AND a.name_en = g.geo_name),
                g.geo_name) AS region_code,
       coalesce((SELECT min(a.name_en) FROM geo_areas a WHERE a.country = g.country AND a.name_local = g.geo_name),
                (SELECT min(a.name_en) FROM geo_areas a WHERE a.country = g.country AND a.name_en = g.geo_name),
                g.geo_name) AS name_en
FROM interest_geo g
