-- Missing share of every column in percent, rounded half to even to 2 decimals.
SELECT 'row_id' AS column_name, round_even(100.0e0 * count_if((row_id IS NULL)) / nullif(count(*), 0), 2) AS missing_percent FROM observations
UNION ALL
SELECT 'site' AS column_name, round_even(100.0e0 * count_if((site IS NULL)) / nullif(count(*), 0), 2) AS missing_percent FROM observations
UNION ALL
SELECT 'observed_at' AS column_name, round_even(100.0e0 * count_if((observed_at IS NULL)) / nullif(count(*), 0), 2) AS missing_percent FROM observations
UNION ALL
SELECT 'loaded_at' AS column_name, round_even(100.0e0 * count_if((loaded_at IS NULL)) / nullif(count(*), 0), 2) AS missing_percent FROM observations
UNION ALL
SELECT 'feature_1' AS column_name, round_even(100.0e0 * count_if((feature_1 IS NULL OR isnan(feature_1))) / nullif(count(*), 0), 2) AS missing_percent FROM observations
UNION ALL
SELECT 'feature_2' AS column_name, round_even(100.0e0 * count_if((feature_2 IS NULL OR isnan(feature_2))) / nullif(count(*), 0), 2) AS missing_percent FROM observations
UNION ALL
SELECT 'feature_3' AS column_name, round_even(100.0e0 * count_if((feature_3 IS NULL OR isnan(feature_3))) / nullif(count(*), 0), 2) AS missing_percent FROM observations
UNION ALL
SELECT 'feature_4' AS column_name, round_even(100.0e0 * count_if((feature_4 IS NULL OR isnan(feature_4))) / nullif(count(*), 0), 2) AS missing_percent FROM observations
UNION ALL
SELECT 'feature_5' AS column_name, round_even(100.0e0 * count_if((feature_5 IS NULL OR isnan(feature_5))) / nullif(count(*), 0), 2) AS missing_percent FROM observations
UNION ALL
SELECT 'sparse_reading' AS column_name, round_even(100.0e0 * count_if((sparse_reading IS NULL OR isnan(sparse_reading))) / nullif(count(*), 0), 2) AS missing_percent FROM observations
UNION ALL
SELECT 'note' AS column_name, round_even(100.0e0 * count_if((note IS NULL)) / nullif(count(*), 0), 2) AS missing_percent FROM observations
UNION ALL
SELECT 'category_a' AS column_name, round_even(100.0e0 * count_if((category_a IS NULL)) / nullif(count(*), 0), 2) AS missing_percent FROM observations
UNION ALL
SELECT 'category_b' AS column_name, round_even(100.0e0 * count_if((category_b IS NULL)) / nullif(count(*), 0), 2) AS missing_percent FROM observations
UNION ALL
SELECT 'target' AS column_name, round_even(100.0e0 * count_if((target IS NULL OR isnan(target))) / nullif(count(*), 0), 2) AS missing_percent FROM observations
