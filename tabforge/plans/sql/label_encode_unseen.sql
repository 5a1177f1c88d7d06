-- New rows' text encoded with training vocabularies; unseen values become -1.
SELECT row_id,
       CASE WHEN n.site IS NULL THEN NULL ELSE coalesce((SELECT CAST(code AS BIGINT) FROM (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT site AS v FROM observations WHERE site IS NOT NULL)) d WHERE d.v = n.site), -1) END AS site,
       CASE WHEN n.note IS NULL THEN NULL ELSE coalesce((SELECT CAST(code AS BIGINT) FROM (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT note AS v FROM observations WHERE note IS NOT NULL)) d WHERE d.v = n.note), -1) END AS note,
       CASE WHEN n.category_a IS NULL THEN NULL ELSE coalesce((SELECT CAST(code AS BIGINT) FROM (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT category_a AS v FROM observations WHERE category_a IS NOT NULL)) d WHERE d.v = n.category_a), -1) END AS category_a,
       CASE WHEN n.category_b IS NULL THEN NULL ELSE coalesce((SELECT CAST(code AS BIGINT) FROM (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT category_b AS v FROM observations WHERE category_b IS NOT NULL)) d WHERE d.v = n.category_b), -1) END AS category_b
FROM new_observations n
