-- Chart of BN from counts after 2017: flag 0 n/M*T/maxT and flag 1 n/C (null unless T > 100), national C/max C,
-- rounded half-even to 2 places.
WITH cur AS (
  SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) = 1
), reg AS (
  SELECT l.locality_id, a.name_en AS region
  FROM localities l JOIN provinces p USING (province_id) JOIN geo_areas a ON a.area_id = p.region_id
), counts AS (
  SELECT t.name AS tag, r.region, year(c.status_new_at)::INT AS year, month(c.status_new_at)::INT AS month,
         count(*)::BIGINT AS n
  FROM cur c JOIN tags t USING (tag_id) JOIN reg r USING (locality_id)
  WHERE c.country = 'BN' AND r.region IS NOT NULL AND year(c.status_new_at) > 2017
  GROUP BY ALL
), c AS (
  SELECT *, sum(n) OVER (PARTITION BY tag, region) AS T, max(n) OVER (PARTITION BY tag, region) AS M,
         sum(n) OVER (PARTITION BY tag, year, month) AS C
  FROM counts
), c2 AS (SELECT *, max(T) OVER (PARTITION BY tag) AS maxT FROM c),
nat AS (SELECT tag, year, month, sum(n) AS C FROM counts GROUP BY ALL),
nation AS (SELECT min(name_en) AS name FROM geo_areas WHERE country = 'BN' AND is_national)
SELECT tag AS TAG, region AS REGION, year AS Year, (month - 1)::INT AS Month, n AS No_of_tickets,
       round_even(CASE WHEN T > 100 THEN n / M * T / maxT END, 2) AS "Index", 0 AS Country_chosen FROM c2
UNION ALL
SELECT tag, region, year, (month - 1)::INT, n, round_even(CASE WHEN T > 100 THEN n / nullif(C, 0) END, 2), 1 FROM c2
UNION ALL
SELECT tag, (SELECT name FROM nation), year, (month - 1)::INT, C::BIGINT,
       round_even(C / nullif(max(C) OVER (PARTITION BY tag), 0), 2), 1 FROM nat
