-- New rows with at least one measurement present.
SELECT * FROM new_observations
WHERE NOT ((feature_1 IS NULL OR isnan(feature_1))
  AND (feature_2 IS NULL OR isnan(feature_2))
  AND (feature_3 IS NULL OR isnan(feature_3))
  AND (feature_4 IS NULL OR isnan(feature_4))
  AND (feature_5 IS NULL OR isnan(feature_5))
  AND (sparse_reading IS NULL OR isnan(sparse_reading))
  AND (note IS NULL)
  AND (category_a IS NULL)
  AND (category_b IS NULL)
  AND (target IS NULL OR isnan(target)))
