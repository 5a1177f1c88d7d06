-- Count, mean, sample std, min, interpolated quartiles and max of numeric columns.
SELECT 'row_id' AS column_name, CAST(count(v) AS BIGINT) AS n_values, avg(v) AS mean, CASE WHEN count(v) > 1 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(row_id AS DOUBLE)) THEN NULL ELSE CAST(row_id AS DOUBLE) END AS v FROM observations)
UNION ALL
SELECT 'feature_1' AS column_name, CAST(count(v) AS BIGINT) AS n_values, avg(v) AS mean, CASE WHEN count(v) > 1 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(feature_1 AS DOUBLE)) THEN NULL ELSE CAST(feature_1 AS DOUBLE) END AS v FROM observations)
UNION ALL
SELECT 'feature_2' AS column_name, CAST(count(v) AS BIGINT) AS n_values, avg(v) AS mean, CASE WHEN count(v) > 1 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(feature_2 AS DOUBLE)) THEN NULL ELSE CAST(feature_2 AS DOUBLE) END AS v FROM observations)
UNION ALL
SELECT 'feature_3' AS column_name, CAST(count(v) AS BIGINT) AS n_values, avg(v) AS mean, CASE WHEN count(v) > 1 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(feature_3 AS DOUBLE)) THEN NULL ELSE CAST(feature_3 AS DOUBLE) END AS v FROM observations)
UNION ALL
SELECT 'feature_4' AS column_name, CAST(count(v) AS BIGINT) AS n_values, avg(v) AS mean, CASE WHEN count(v) > 1 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(feature_4 AS DOUBLE)) THEN NULL ELSE CAST(feature_4 AS DOUBLE) END AS v FROM observations)
UNION ALL
SELECT 'feature_5' AS column_name, CAST(count(v) AS BIGINT) AS n_values, avg(v) AS mean, CASE WHEN count(v) > 1 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(feature_5 AS DOUBLE)) THEN NULL ELSE CAST(feature_5 AS DOUBLE) END AS v FROM observations)
UNION ALL
SELECT 'sparse_reading' AS column_name, CAST(count(v) AS BIGINT) AS n_values, avg(v) AS mean, CASE WHEN count(v) > 1 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(sparse_reading AS DOUBLE)) THEN NULL ELSE CAST(sparse_reading AS DOUBLE) END AS v FROM observations)
UNION ALL
SELECT 'target' AS column_name, CAST(count(v) AS BIGINT) AS n_values, avg(v) AS mean, CASE WHEN count(v) > 1 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(target AS DOUBLE)) THEN NULL ELSE CAST(target AS DOUBLE) END AS v FROM observations)
