-- Per row, the largest minus the smallest non-missing measurement.
SELECT row_id, loaded_at, list_max(l) - list_min(l) AS feature_range
FROM (SELECT row_id, loaded_at, list_filter([feature_1, feature_2, feature_3, feature_4, feature_5, sparse_reading, target], lambda x: x IS NOT NULL AND NOT isnan(x)) AS l FROM observations)
