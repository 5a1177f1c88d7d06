-- Text columns with gaps filled by the most frequent value (ties to the smallest).
SELECT row_id, loaded_at,
       coalesce(site, (SELECT first(v ORDER BY n DESC, v) FROM (SELECT site AS v, count(*) AS n FROM observations WHERE site IS NOT NULL GROUP BY site))) AS site,
       coalesce(note, (SELECT first(v ORDER BY n DESC, v) FROM (SELECT note AS v, count(*) AS n FROM observations WHERE note IS NOT NULL GROUP BY note))) AS note,
       coalesce(category_a, (SELECT first(v ORDER BY n DESC, v) FROM (SELECT category_a AS v, count(*) AS n FROM observations WHERE category_a IS NOT NULL GROUP BY category_a))) AS category_a,
       coalesce(category_b, (SELECT first(v ORDER BY n DESC, v) FROM (SELECT category_b AS v, count(*) AS n FROM observations WHERE category_b IS NOT NULL GROUP BY category_b))) AS category_b
FROM observations
