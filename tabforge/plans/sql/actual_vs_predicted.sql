-- Valid full-fit pairs with the perfect-fit line's bounds per run and model.
WITH v AS (SELECT * FROM predictions WHERE fold IS NULL AND actual IS NOT NULL AND NOT isnan(actual) AND predicted IS NOT NULL AND NOT isnan(predicted))
SELECT v.run_id, v.model_name, v.row_id, v.actual, v.predicted, b.line_min, b.line_max
FROM v JOIN (SELECT run_id, model_name, least(min(actual), min(predicted)) AS line_min,
                    greatest(max(actual), max(predicted)) AS line_max
             FROM v GROUP BY run_id, model_name) b
  ON v.run_id = b.run_id AND v.model_name = b.model_name
