-- Text values replaced by their 0-based rank among sorted distinct values.
SELECT row_id, loaded_at,
       (SELECT CAST(code AS BIGINT) FROM (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT site AS v FROM observations WHERE site IS NOT NULL)) d WHERE d.v = o.site) AS site,
       (SELECT CAST(code AS BIGINT) FROM (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT note AS v FROM observations WHERE note IS NOT NULL)) d WHERE d.v = o.note) AS note,
       (SELECT CAST(code AS BIGINT) FROM (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT category_a AS v FROM observations WHERE category_a IS NOT NULL)) d WHERE d.v = o.category_a) AS category_a,
       (SELECT CAST(code AS BIGINT) FROM (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT category_b AS v FROM observations WHERE category_b IS NOT NULL)) d WHERE d.v = o.category_b) AS category_b
FROM observations o
