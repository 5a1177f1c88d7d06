-- New rows cleaned with the stored state: fill, encode (unseen -1), scale.
SELECT n.row_id,
       n.observed_at,
       n.loaded_at,
       coalesce(CAST((SELECT list_position(vocabulary, coalesce(n.site, mode)) FROM preprocess_state WHERE column_name = 'site') AS BIGINT) - 1, -1) AS site,
       (coalesce(CASE WHEN isnan(n.feature_1) THEN NULL ELSE n.feature_1 END, (SELECT median FROM preprocess_state WHERE column_name = 'feature_1')) - (SELECT mean FROM preprocess_state WHERE column_name = 'feature_1')) / (SELECT CASE WHEN scale IS NULL OR scale = 0 THEN 1.0e0 ELSE scale END FROM preprocess_state WHERE column_name = 'feature_1') AS feature_1,
       (coalesce(CASE WHEN isnan(n.feature_2) THEN NULL ELSE n.feature_2 END, (SELECT median FROM preprocess_state WHERE column_name = 'feature_2')) - (SELECT mean FROM preprocess_state WHERE column_name = 'feature_2')) / (SELECT CASE WHEN scale IS NULL OR scale = 0 THEN 1.0e0 ELSE scale END FROM preprocess_state WHERE column_name = 'feature_2') AS feature_2,
       (coalesce(CASE WHEN isnan(n.feature_3) THEN NULL ELSE n.feature_3 END, (SELECT median FROM preprocess_state WHERE column_name = 'feature_3')) - (SELECT mean FROM preprocess_state WHERE column_name = 'feature_3')) / (SELECT CASE WHEN scale IS NULL OR scale = 0 THEN 1.0e0 ELSE scale END FROM preprocess_state WHERE column_name = 'feature_3') AS feature_3,
       (coalesce(CASE WHEN isnan(n.feature_4) THEN NULL ELSE n.feature_4 END, (SELECT median FROM preprocess_state WHERE column_name = 'feature_4')) - (SELECT mean FROM preprocess_state WHERE column_name = 'feature_4')) / (SELECT CASE WHEN scale IS NULL OR scale = 0 THEN 1.0e0 ELSE scale END FROM preprocess_state WHERE column_name = 'feature_4') AS feature_4,
       (coalesce(CASE WHEN isnan(n.feature_5) THEN NULL ELSE n.feature_5 END, (SELECT median FROM preprocess_state WHERE column_name = 'feature_5')) - (SELECT mean FROM preprocess_state WHERE column_name = 'feature_5')) / (SELECT CASE WHEN scale IS NULL OR scale = 0 THEN 1.0e0 ELSE scale END FROM preprocess_state WHERE column_name = 'feature_5') AS feature_5,
       coalesce(CAST((SELECT list_position(vocabulary, coalesce(n.category_a, mode)) FROM preprocess_state WHERE column_name = 'category_a') AS BIGINT) - 1, -1) AS category_a,
       coalesce(CAST((SELECT list_position(vocabulary, coalesce(n.category_b, mode)) FROM preprocess_state WHERE column_name = 'category_b') AS BIGINT) - 1, -1) AS category_b,
       n.target
FROM new_observations n
