-- One-feature least-squares lines cross-validated on MD5-hashed folds.
WITH d AS (SELECT DISTINCT * FROM observations),
k AS (SELECT *, CAST(('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT % 5 AS INTEGER) AS fold FROM d),
v AS (SELECT * FROM (
    SELECT 'feature_1' AS candidate, 0 AS cand_order, fold, CASE WHEN isnan(feature_1) THEN NULL ELSE feature_1 END AS x, CASE WHEN isnan(target) THEN NULL ELSE target END AS y FROM k
    UNION ALL
    SELECT 'feature_2' AS candidate, 1 AS cand_order, fold, CASE WHEN isnan(feature_2) THEN NULL ELSE feature_2 END AS x, CASE WHEN isnan(target) THEN NULL ELSE target END AS y FROM k
    UNION ALL
    SELECT 'feature_3' AS candidate, 2 AS cand_order, fold, CASE WHEN isnan(feature_3) THEN NULL ELSE feature_3 END AS x, CASE WHEN isnan(target) THEN NULL ELSE target END AS y FROM k
    UNION ALL
    SELECT 'feature_4' AS candidate, 3 AS cand_order, fold, CASE WHEN isnan(feature_4) THEN NULL ELSE feature_4 END AS x, CASE WHEN isnan(target) THEN NULL ELSE target END AS y FROM k
    UNION ALL
    SELECT 'feature_5' AS candidate, 4 AS cand_order, fold, CASE WHEN isnan(feature_5) THEN NULL ELSE feature_5 END AS x, CASE WHEN isnan(target) THEN NULL ELSE target END AS y FROM k
) WHERE x IS NOT NULL AND y IS NOT NULL),
folds AS (SELECT DISTINCT candidate, fold FROM v),
fits AS (SELECT f.candidate, f.fold, regr_intercept(v.y, v.x) AS a, regr_slope(v.y, v.x) AS b
         FROM folds f JOIN v ON v.candidate = f.candidate AND v.fold <> f.fold
         GROUP BY f.candidate, f.fold),
m AS (SELECT v.candidate, v.fold, count(*) AS n,
             CASE WHEN count(*) < 2 THEN NULL
                  WHEN var_pop(v.y) * count(*) = 0 THEN CASE WHEN sum((v.y - (a + b * v.x)) * (v.y - (a + b * v.x))) = 0 THEN 1.0e0 ELSE 0.0e0 END
                  ELSE 1.0e0 - sum((v.y - (a + b * v.x)) * (v.y - (a + b * v.x))) / (var_pop(v.y) * count(*)) END AS r2,
             avg(abs(v.y - (a + b * v.x))) AS mae,
             sqrt(avg((v.y - (a + b * v.x)) * (v.y - (a + b * v.x)))) AS rmse
      FROM v JOIN fits ON v.candidate = fits.candidate AND v.fold = fits.fold
      GROUP BY v.candidate, v.fold),
s AS (SELECT candidate, min(cand_order) AS cand_order,
             round_even(avg(r2), 4) AS cv_r2_mean, round_even(stddev_pop(r2), 4) AS cv_r2_std,
             round_even(avg(mae), 4) AS cv_mae_mean, round_even(avg(rmse), 4) AS cv_rmse_mean
      FROM m JOIN (SELECT DISTINCT candidate AS cc, cand_order FROM v) o ON o.cc = m.candidate
      GROUP BY candidate)
SELECT candidate, cv_r2_mean, cv_r2_std, cv_mae_mean, cv_rmse_mean,
       candidate = (SELECT first(candidate ORDER BY cv_r2_mean DESC, cand_order) FROM s WHERE cv_r2_mean IS NOT NULL) AS is_best
FROM s
