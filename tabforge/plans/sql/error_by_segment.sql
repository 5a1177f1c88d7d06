WITH latest AS (
  SELECT row_id, arg_max({site: site, category_a: category_a, category_b: category_b}, loaded_at) AS a
  FROM observations GROUP BY row_id
), scored AS (
  SELECT p.run_id, p.model_name, p.actual, p.predicted, p.actual - p.predicted AS e, l.a
  FROM predictions p LEFT JOIN latest l USING (row_id)
  WHERE p.fold IS NOT NULL AND p.actual IS NOT NULL AND NOT isnan(p.actual) AND p.predicted IS NOT NULL AND NOT isnan(p.predicted)
), cells AS (
  SELECT *, 'site' AS column_name, a.site AS value FROM scored
  UNION ALL SELECT *, 'category_a', a.category_a FROM scored
  UNION ALL SELECT *, 'category_b', a.category_b FROM scored
)
SELECT run_id, model_name, column_name, value, count(*) AS n, avg(e) AS mean_residual,
  CASE WHEN count(*) < 2 THEN NULL
       WHEN min(actual) = max(actual) THEN CASE WHEN sum(e * e) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum(e * e) / (var_pop(actual) * count(*)) END AS r2,
  avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM cells GROUP BY ALL
