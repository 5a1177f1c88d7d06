-- Per row, the sample std of its non-missing measurements.
SELECT row_id, loaded_at, CASE WHEN len(l) > 1 THEN list_aggregate(l, 'stddev_samp') END AS feature_std
FROM (SELECT row_id, loaded_at, list_filter([feature_1, feature_2, feature_3, feature_4, feature_5, sparse_reading, target], lambda x: x IS NOT NULL AND NOT isnan(x)) AS l FROM observations)
