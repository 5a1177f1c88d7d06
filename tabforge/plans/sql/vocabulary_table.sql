-- Codes of the filled categorical values of the deduplicated labelled table.
WITH d AS (SELECT DISTINCT row_id, site, observed_at, loaded_at, feature_1, feature_2, feature_3, feature_4, feature_5, category_a, category_b, target FROM observations)
SELECT 'site' AS column_name, v AS value, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code FROM (SELECT DISTINCT site AS v FROM d WHERE site IS NOT NULL)
UNION ALL
SELECT 'category_a' AS column_name, v AS value, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code FROM (SELECT DISTINCT category_a AS v FROM d WHERE category_a IS NOT NULL)
UNION ALL
SELECT 'category_b' AS column_name, v AS value, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code FROM (SELECT DISTINCT category_b AS v FROM d WHERE category_b IS NOT NULL)
