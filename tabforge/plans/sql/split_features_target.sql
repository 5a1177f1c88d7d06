-- Row key, numeric feature values as an array (null for missing) and the label.
SELECT row_id, [CASE WHEN isnan(feature_1) THEN NULL ELSE feature_1 END, CASE WHEN isnan(feature_2) THEN NULL ELSE feature_2 END, CASE WHEN isnan(feature_3) THEN NULL ELSE feature_3 END, CASE WHEN isnan(feature_4) THEN NULL ELSE feature_4 END, CASE WHEN isnan(feature_5) THEN NULL ELSE feature_5 END, CASE WHEN isnan(sparse_reading) THEN NULL ELSE sparse_reading END] AS features, target AS label
FROM observations
