-- Keys of observations carrying more than one distinct target.
SELECT row_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT target) AS BIGINT) AS n_targets,
       min(target) AS min_target, max(target) AS max_target,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM observations
GROUP BY row_id
HAVING count(DISTINCT target) > 1
