SELECT DISTINCT ON (row_id) * EXCLUDE (later)
FROM (SELECT *, 0 AS later FROM observations UNION ALL BY NAME SELECT *, 1 AS later FROM new_observations)
WHERE target IS NOT NULL AND NOT isnan(target)
ORDER BY row_id, loaded_at DESC, later DESC
