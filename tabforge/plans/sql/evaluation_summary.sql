-- The seven reported metrics per evaluation run and model.
WITH m AS (
SELECT run_id, model_name, fold, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN var_pop(actual) * count(*) = 0 THEN CASE WHEN sum((actual - predicted) * (actual - predicted)) = 0 THEN 1.0e0 ELSE 0.0e0 END
            ELSE 1.0e0 - sum((actual - predicted) * (actual - predicted)) / (var_pop(actual) * count(*)) END AS r2,
       avg(abs(actual - predicted)) AS mae,
       sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse
FROM predictions
WHERE actual IS NOT NULL AND NOT isnan(actual) AND predicted IS NOT NULL AND NOT isnan(predicted)
GROUP BY run_id, model_name, fold
), runs AS (SELECT DISTINCT run_id FROM predictions WHERE fold IS NOT NULL)
SELECT run_id, model_name,
       round_even(avg(r2) FILTER (WHERE fold IS NOT NULL), 4) AS cv_r2_mean,
       round_even(stddev_pop(r2) FILTER (WHERE fold IS NOT NULL), 4) AS cv_r2_std,
       round_even(avg(mae) FILTER (WHERE fold IS NOT NULL), 4) AS cv_mae_mean,
       round_even(avg(rmse) FILTER (WHERE fold IS NOT NULL), 4) AS cv_rmse_mean,
       round_even(max(r2) FILTER (WHERE fold IS NULL), 4) AS train_r2,
       round_even(max(mae) FILTER (WHERE fold IS NULL), 4) AS train_mae,
       round_even(max(rmse) FILTER (WHERE fold IS NULL), 4) AS train_rmse
FROM m WHERE run_id IN (SELECT run_id FROM runs)
GROUP BY run_id, model_name
