-- Non-null count, distinct count, most frequent value (ties to the smallest) and its count.
SELECT 'site' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_values, CAST(count(v) AS BIGINT) AS n_unique, first(v ORDER BY n DESC, v ASC) AS top, CAST(max(n) AS BIGINT) AS freq FROM (SELECT site AS v, count(*) AS n FROM observations WHERE site IS NOT NULL GROUP BY site)
UNION ALL
SELECT 'note' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_values, CAST(count(v) AS BIGINT) AS n_unique, first(v ORDER BY n DESC, v ASC) AS top, CAST(max(n) AS BIGINT) AS freq FROM (SELECT note AS v, count(*) AS n FROM observations WHERE note IS NOT NULL GROUP BY note)
UNION ALL
SELECT 'category_a' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_values, CAST(count(v) AS BIGINT) AS n_unique, first(v ORDER BY n DESC, v ASC) AS top, CAST(max(n) AS BIGINT) AS freq FROM (SELECT category_a AS v, count(*) AS n FROM observations WHERE category_a IS NOT NULL GROUP BY category_a)
UNION ALL
SELECT 'category_b' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_values, CAST(count(v) AS BIGINT) AS n_unique, first(v ORDER BY n DESC, v ASC) AS top, CAST(max(n) AS BIGINT) AS freq FROM (SELECT category_b AS v, count(*) AS n FROM observations WHERE category_b IS NOT NULL GROUP BY category_b)
