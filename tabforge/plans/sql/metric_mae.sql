-- MAE per run, model and fold.
SELECT run_id, model_name, fold, n, mae FROM (
SELECT run_id, model_name, fold, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN var_pop(actual) * count(*) = 0 THEN CASE WHEN sum((actual - predicted) * (actual - predicted)) = 0 THEN 1.0e0 ELSE 0.0e0 END
            ELSE 1.0e0 - sum((actual - predicted) * (actual - predicted)) / (var_pop(actual) * count(*)) END AS r2,
       avg(abs(actual - predicted)) AS mae,
       sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse
FROM predictions
WHERE actual IS NOT NULL AND NOT isnan(actual) AND predicted IS NOT NULL AND NOT isnan(predicted)
GROUP BY run_id, model_name, fold
)
