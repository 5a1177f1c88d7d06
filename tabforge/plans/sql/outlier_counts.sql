-- Exact 1.5*IQR fences and counts of values strictly outside them.
SELECT 'feature_1' AS column_name, q1, q3, q1 - 1.5e0 * (q3 - q1) AS lower, q3 + 1.5e0 * (q3 - q1) AS upper, CAST((SELECT count_if(v < q1 - 1.5e0 * (q3 - q1) OR v > q3 + 1.5e0 * (q3 - q1)) FROM (SELECT CASE WHEN isnan(feature_1) THEN NULL ELSE feature_1 END AS v FROM observations)) AS BIGINT) AS n_outliers FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CASE WHEN isnan(feature_1) THEN NULL ELSE feature_1 END AS v FROM observations))
UNION ALL
SELECT 'feature_2' AS column_name, q1, q3, q1 - 1.5e0 * (q3 - q1) AS lower, q3 + 1.5e0 * (q3 - q1) AS upper, CAST((SELECT count_if(v < q1 - 1.5e0 * (q3 - q1) OR v > q3 + 1.5e0 * (q3 - q1)) FROM (SELECT CASE WHEN isnan(feature_2) THEN NULL ELSE feature_2 END AS v FROM observations)) AS BIGINT) AS n_outliers FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CASE WHEN isnan(feature_2) THEN NULL ELSE feature_2 END AS v FROM observations))
UNION ALL
SELECT 'feature_3' AS column_name, q1, q3, q1 - 1.5e0 * (q3 - q1) AS lower, q3 + 1.5e0 * (q3 - q1) AS upper, CAST((SELECT count_if(v < q1 - 1.5e0 * (q3 - q1) OR v > q3 + 1.5e0 * (q3 - q1)) FROM (SELECT CASE WHEN isnan(feature_3) THEN NULL ELSE feature_3 END AS v FROM observations)) AS BIGINT) AS n_outliers FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CASE WHEN isnan(feature_3) THEN NULL ELSE feature_3 END AS v FROM observations))
UNION ALL
SELECT 'feature_4' AS column_name, q1, q3, q1 - 1.5e0 * (q3 - q1) AS lower, q3 + 1.5e0 * (q3 - q1) AS upper, CAST((SELECT count_if(v < q1 - 1.5e0 * (q3 - q1) OR v > q3 + 1.5e0 * (q3 - q1)) FROM (SELECT CASE WHEN isnan(feature_4) THEN NULL ELSE feature_4 END AS v FROM observations)) AS BIGINT) AS n_outliers FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CASE WHEN isnan(feature_4) THEN NULL ELSE feature_4 END AS v FROM observations))
UNION ALL
SELECT 'feature_5' AS column_name, q1, q3, q1 - 1.5e0 * (q3 - q1) AS lower, q3 + 1.5e0 * (q3 - q1) AS upper, CAST((SELECT count_if(v < q1 - 1.5e0 * (q3 - q1) OR v > q3 + 1.5e0 * (q3 - q1)) FROM (SELECT CASE WHEN isnan(feature_5) THEN NULL ELSE feature_5 END AS v FROM observations)) AS BIGINT) AS n_outliers FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CASE WHEN isnan(feature_5) THEN NULL ELSE feature_5 END AS v FROM observations))
UNION ALL
SELECT 'sparse_reading' AS column_name, q1, q3, q1 - 1.5e0 * (q3 - q1) AS lower, q3 + 1.5e0 * (q3 - q1) AS upper, CAST((SELECT count_if(v < q1 - 1.5e0 * (q3 - q1) OR v > q3 + 1.5e0 * (q3 - q1)) FROM (SELECT CASE WHEN isnan(sparse_reading) THEN NULL ELSE sparse_reading END AS v FROM observations)) AS BIGINT) AS n_outliers FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CASE WHEN isnan(sparse_reading) THEN NULL ELSE sparse_reading END AS v FROM observations))
