-- Numeric features centred and divided by their population std (1 if constant).
SELECT row_id, loaded_at,
       (CASE WHEN isnan(feature_1) THEN NULL ELSE feature_1 END - (SELECT avg(v) FROM (SELECT CASE WHEN isnan(feature_1) THEN NULL ELSE feature_1 END AS v FROM observations))) / (SELECT CASE WHEN coalesce(stddev_pop(v), 0) = 0 THEN 1.0e0 ELSE stddev_pop(v) END FROM (SELECT CASE WHEN isnan(feature_1) THEN NULL ELSE feature_1 END AS v FROM observations)) AS feature_1,
       (CASE WHEN isnan(feature_2) THEN NULL ELSE feature_2 END - (SELECT avg(v) FROM (SELECT CASE WHEN isnan(feature_2) THEN NULL ELSE feature_2 END AS v FROM observations))) / (SELECT CASE WHEN coalesce(stddev_pop(v), 0) = 0 THEN 1.0e0 ELSE stddev_pop(v) END FROM (SELECT CASE WHEN isnan(feature_2) THEN NULL ELSE feature_2 END AS v FROM observations)) AS feature_2,
       (CASE WHEN isnan(feature_3) THEN NULL ELSE feature_3 END - (SELECT avg(v) FROM (SELECT CASE WHEN isnan(feature_3) THEN NULL ELSE feature_3 END AS v FROM observations))) / (SELECT CASE WHEN coalesce(stddev_pop(v), 0) = 0 THEN 1.0e0 ELSE stddev_pop(v) END FROM (SELECT CASE WHEN isnan(feature_3) THEN NULL ELSE feature_3 END AS v FROM observations)) AS feature_3,
       (CASE WHEN isnan(feature_4) THEN NULL ELSE feature_4 END - (SELECT avg(v) FROM (SELECT CASE WHEN isnan(feature_4) THEN NULL ELSE feature_4 END AS v FROM observations))) / (SELECT CASE WHEN coalesce(stddev_pop(v), 0) = 0 THEN 1.0e0 ELSE stddev_pop(v) END FROM (SELECT CASE WHEN isnan(feature_4) THEN NULL ELSE feature_4 END AS v FROM observations)) AS feature_4,
       (CASE WHEN isnan(feature_5) THEN NULL ELSE feature_5 END - (SELECT avg(v) FROM (SELECT CASE WHEN isnan(feature_5) THEN NULL ELSE feature_5 END AS v FROM observations))) / (SELECT CASE WHEN coalesce(stddev_pop(v), 0) = 0 THEN 1.0e0 ELSE stddev_pop(v) END FROM (SELECT CASE WHEN isnan(feature_5) THEN NULL ELSE feature_5 END AS v FROM observations)) AS feature_5,
       (CASE WHEN isnan(sparse_reading) THEN NULL ELSE sparse_reading END - (SELECT avg(v) FROM (SELECT CASE WHEN isnan(sparse_reading) THEN NULL ELSE sparse_reading END AS v FROM observations))) / (SELECT CASE WHEN coalesce(stddev_pop(v), 0) = 0 THEN 1.0e0 ELSE stddev_pop(v) END FROM (SELECT CASE WHEN isnan(sparse_reading) THEN NULL ELSE sparse_reading END AS v FROM observations)) AS sparse_reading
FROM observations
