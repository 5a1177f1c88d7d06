-- Valid predictions with their residual, actual minus predicted.
SELECT run_id, model_name, fold, row_id, actual, predicted, actual - predicted AS residual
FROM predictions WHERE actual IS NOT NULL AND NOT isnan(actual) AND predicted IS NOT NULL AND NOT isnan(predicted)
