-- Numeric features capped at their exact 1.5*IQR fences; missing stays null.
SELECT row_id, loaded_at,
       CASE WHEN CASE WHEN isnan(feature_1) THEN NULL ELSE feature_1 END < (SELECT quantile_cont(v, 0.25) - 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(feature_1) THEN NULL ELSE feature_1 END AS v FROM observations)) THEN (SELECT quantile_cont(v, 0.25) - 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(feature_1) THEN NULL ELSE feature_1 END AS v FROM observations)) WHEN CASE WHEN isnan(feature_1) THEN NULL ELSE feature_1 END > (SELECT quantile_cont(v, 0.75) + 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(feature_1) THEN NULL ELSE feature_1 END AS v FROM observations)) THEN (SELECT quantile_cont(v, 0.75) + 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(feature_1) THEN NULL ELSE feature_1 END AS v FROM observations)) ELSE CASE WHEN isnan(feature_1) THEN NULL ELSE feature_1 END END AS feature_1,
       CASE WHEN CASE WHEN isnan(feature_2) THEN NULL ELSE feature_2 END < (SELECT quantile_cont(v, 0.25) - 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(feature_2) THEN NULL ELSE feature_2 END AS v FROM observations)) THEN (SELECT quantile_cont(v, 0.25) - 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(feature_2) THEN NULL ELSE feature_2 END AS v FROM observations)) WHEN CASE WHEN isnan(feature_2) THEN NULL ELSE feature_2 END > (SELECT quantile_cont(v, 0.75) + 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(feature_2) THEN NULL ELSE feature_2 END AS v FROM observations)) THEN (SELECT quantile_cont(v, 0.75) + 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(feature_2) THEN NULL ELSE feature_2 END AS v FROM observations)) ELSE CASE WHEN isnan(feature_2) THEN NULL ELSE feature_2 END END AS feature_2,
       CASE WHEN CASE WHEN isnan(feature_3) THEN NULL ELSE feature_3 END < (SELECT quantile_cont(v, 0.25) - 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(feature_3) THEN NULL ELSE feature_3 END AS v FROM observations)) THEN (SELECT quantile_cont(v, 0.25) - 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(feature_3) THEN NULL ELSE feature_3 END AS v FROM observations)) WHEN CASE WHEN isnan(feature_3) THEN NULL ELSE feature_3 END > (SELECT quantile_cont(v, 0.75) + 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(feature_3) THEN NULL ELSE feature_3 END AS v FROM observations)) THEN (SELECT quantile_cont(v, 0.75) + 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(feature_3) THEN NULL ELSE feature_3 END AS v FROM observations)) ELSE CASE WHEN isnan(feature_3) THEN NULL ELSE feature_3 END END AS feature_3,
       CASE WHEN CASE WHEN isnan(feature_4) THEN NULL ELSE feature_4 END < (SELECT quantile_cont(v, 0.25) - 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(feature_4) THEN NULL ELSE feature_4 END AS v FROM observations)) THEN (SELECT quantile_cont(v, 0.25) - 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(feature_4) THEN NULL ELSE feature_4 END AS v FROM observations)) WHEN CASE WHEN isnan(feature_4) THEN NULL ELSE feature_4 END > (SELECT quantile_cont(v, 0.75) + 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(feature_4) THEN NULL ELSE feature_4 END AS v FROM observations)) THEN (SELECT quantile_cont(v, 0.75) + 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(feature_4) THEN NULL ELSE feature_4 END AS v FROM observations)) ELSE CASE WHEN isnan(feature_4) THEN NULL ELSE feature_4 END END AS feature_4,
       CASE WHEN CASE WHEN isnan(feature_5) THEN NULL ELSE feature_5 END < (SELECT quantile_cont(v, 0.25) - 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(feature_5) THEN NULL ELSE feature_5 END AS v FROM observations)) THEN (SELECT quantile_cont(v, 0.25) - 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(feature_5) THEN NULL ELSE feature_5 END AS v FROM observations)) WHEN CASE WHEN isnan(feature_5) THEN NULL ELSE feature_5 END > (SELECT quantile_cont(v, 0.75) + 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(feature_5) THEN NULL ELSE feature_5 END AS v FROM observations)) THEN (SELECT quantile_cont(v, 0.75) + 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(feature_5) THEN NULL ELSE feature_5 END AS v FROM observations)) ELSE CASE WHEN isnan(feature_5) THEN NULL ELSE feature_5 END END AS feature_5,
       CASE WHEN CASE WHEN isnan(sparse_reading) THEN NULL ELSE sparse_reading END < (SELECT quantile_cont(v, 0.25) - 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(sparse_reading) THEN NULL ELSE sparse_reading END AS v FROM observations)) THEN (SELECT quantile_cont(v, 0.25) - 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(sparse_reading) THEN NULL ELSE sparse_reading END AS v FROM observations)) WHEN CASE WHEN isnan(sparse_reading) THEN NULL ELSE sparse_reading END > (SELECT quantile_cont(v, 0.75) + 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(sparse_reading) THEN NULL ELSE sparse_reading END AS v FROM observations)) THEN (SELECT quantile_cont(v, 0.75) + 1.5e0 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) FROM (SELECT CASE WHEN isnan(sparse_reading) THEN NULL ELSE sparse_reading END AS v FROM observations)) ELSE CASE WHEN isnan(sparse_reading) THEN NULL ELSE sparse_reading END END AS sparse_reading
FROM observations
