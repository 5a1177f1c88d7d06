-- Numeric features with gaps filled by each column's median.
SELECT row_id, loaded_at,
       CASE WHEN (feature_1 IS NULL OR isnan(feature_1)) THEN (SELECT quantile_cont(v, 0.5) FROM (SELECT CASE WHEN isnan(feature_1) THEN NULL ELSE feature_1 END AS v FROM observations)) ELSE feature_1 END AS feature_1,
       CASE WHEN (feature_2 IS NULL OR isnan(feature_2)) THEN (SELECT quantile_cont(v, 0.5) FROM (SELECT CASE WHEN isnan(feature_2) THEN NULL ELSE feature_2 END AS v FROM observations)) ELSE feature_2 END AS feature_2,
       CASE WHEN (feature_3 IS NULL OR isnan(feature_3)) THEN (SELECT quantile_cont(v, 0.5) FROM (SELECT CASE WHEN isnan(feature_3) THEN NULL ELSE feature_3 END AS v FROM observations)) ELSE feature_3 END AS feature_3,
       CASE WHEN (feature_4 IS NULL OR isnan(feature_4)) THEN (SELECT quantile_cont(v, 0.5) FROM (SELECT CASE WHEN isnan(feature_4) THEN NULL ELSE feature_4 END AS v FROM observations)) ELSE feature_4 END AS feature_4,
       CASE WHEN (feature_5 IS NULL OR isnan(feature_5)) THEN (SELECT quantile_cont(v, 0.5) FROM (SELECT CASE WHEN isnan(feature_5) THEN NULL ELSE feature_5 END AS v FROM observations)) ELSE feature_5 END AS feature_5,
       CASE WHEN (sparse_reading IS NULL OR isnan(sparse_reading)) THEN (SELECT quantile_cont(v, 0.5) FROM (SELECT CASE WHEN isnan(sparse_reading) THEN NULL ELSE sparse_reading END AS v FROM observations)) ELSE sparse_reading END AS sparse_reading
FROM observations
