-- Labelled rows with something in them, plus row mean, sample std and range.
SELECT * EXCLUDE (l),
       CASE WHEN len(l) > 0 THEN list_sum(l) / len(l) END AS feature_mean,
       CASE WHEN len(l) > 1 THEN list_aggregate(l, 'stddev_samp') END AS feature_std,
       list_max(l) - list_min(l) AS feature_range
FROM (SELECT *, list_filter([feature_1, feature_2, feature_3, feature_4, feature_5, sparse_reading, target], lambda x: x IS NOT NULL AND NOT isnan(x)) AS l FROM observations
      WHERE NOT ((site IS NULL) AND (feature_1 IS NULL OR isnan(feature_1)) AND (feature_2 IS NULL OR isnan(feature_2)) AND (feature_3 IS NULL OR isnan(feature_3)) AND (feature_4 IS NULL OR isnan(feature_4)) AND (feature_5 IS NULL OR isnan(feature_5)) AND (sparse_reading IS NULL OR isnan(sparse_reading)) AND (note IS NULL) AND (category_a IS NULL) AND (category_b IS NULL) AND (target IS NULL OR isnan(target))))
