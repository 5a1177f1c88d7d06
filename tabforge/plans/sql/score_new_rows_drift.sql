-- Per feature of the fitted state: new rows missing, strictly outside the capping fences
-- (numeric) or present but not in the vocabulary (text). sparse_reading and note are the sparse
-- columns of these tables.
WITH d AS (SELECT DISTINCT row_id, site, observed_at, loaded_at, feature_1, feature_2, feature_3, feature_4, feature_5, category_a, category_b, target FROM observations),
med AS (SELECT quantile_cont(CASE WHEN isnan(feature_1) THEN NULL ELSE feature_1 END, 0.5) AS m_feature_1,
       quantile_cont(CASE WHEN isnan(feature_2) THEN NULL ELSE feature_2 END, 0.5) AS m_feature_2,
       quantile_cont(CASE WHEN isnan(feature_3) THEN NULL ELSE feature_3 END, 0.5) AS m_feature_3,
       quantile_cont(CASE WHEN isnan(feature_4) THEN NULL ELSE feature_4 END, 0.5) AS m_feature_4,
       quantile_cont(CASE WHEN isnan(feature_5) THEN NULL ELSE feature_5 END, 0.5) AS m_feature_5 FROM d),
mo AS (SELECT (SELECT first(v ORDER BY n DESC, v) FROM (SELECT site AS v, count(*) AS n FROM d WHERE site IS NOT NULL GROUP BY site)) AS o_site,
       (SELECT first(v ORDER BY n DESC, v) FROM (SELECT category_a AS v, count(*) AS n FROM d WHERE category_a IS NOT NULL GROUP BY category_a)) AS o_category_a,
       (SELECT first(v ORDER BY n DESC, v) FROM (SELECT category_b AS v, count(*) AS n FROM d WHERE category_b IS NOT NULL GROUP BY category_b)) AS o_category_b),
f AS (SELECT row_id, observed_at, loaded_at, target, coalesce(CASE WHEN isnan(feature_1) THEN NULL ELSE feature_1 END, m_feature_1) AS feature_1, coalesce(CASE WHEN isnan(feature_2) THEN NULL ELSE feature_2 END, m_feature_2) AS feature_2, coalesce(CASE WHEN isnan(feature_3) THEN NULL ELSE feature_3 END, m_feature_3) AS feature_3, coalesce(CASE WHEN isnan(feature_4) THEN NULL ELSE feature_4 END, m_feature_4) AS feature_4, coalesce(CASE WHEN isnan(feature_5) THEN NULL ELSE feature_5 END, m_feature_5) AS feature_5, coalesce(site, o_site) AS site, coalesce(category_a, o_category_a) AS category_a, coalesce(category_b, o_category_b) AS category_b FROM d, med, mo),
q AS (SELECT quantile_cont(feature_1, 0.25) AS a_feature_1, quantile_cont(feature_1, 0.75) AS b_feature_1,
       quantile_cont(feature_2, 0.25) AS a_feature_2, quantile_cont(feature_2, 0.75) AS b_feature_2,
       quantile_cont(feature_3, 0.25) AS a_feature_3, quantile_cont(feature_3, 0.75) AS b_feature_3,
       quantile_cont(feature_4, 0.25) AS a_feature_4, quantile_cont(feature_4, 0.75) AS b_feature_4,
       quantile_cont(feature_5, 0.25) AS a_feature_5, quantile_cont(feature_5, 0.75) AS b_feature_5 FROM f),
vs_site AS (SELECT DISTINCT site AS v FROM f),
vs_category_a AS (SELECT DISTINCT category_a AS v FROM f),
vs_category_b AS (SELECT DISTINCT category_b AS v FROM f),
r AS (
SELECT 'site' AS column_name, 'categorical' AS role, 1 AS position, count(*) AS n_rows, count(*) FILTER (WHERE site IS NULL) AS n_missing, CAST(NULL AS DOUBLE) AS lower_fence, CAST(NULL AS DOUBLE) AS upper_fence, CAST(NULL AS BIGINT) AS n_below, CAST(NULL AS BIGINT) AS n_above, count(*) FILTER (WHERE site IS NOT NULL AND site NOT IN (SELECT v FROM vs_site)) AS n_unseen FROM new_observations
UNION ALL
SELECT 'category_a' AS column_name, 'categorical' AS role, 11 AS position, count(*) AS n_rows, count(*) FILTER (WHERE category_a IS NULL) AS n_missing, CAST(NULL AS DOUBLE) AS lower_fence, CAST(NULL AS DOUBLE) AS upper_fence, CAST(NULL AS BIGINT) AS n_below, CAST(NULL AS BIGINT) AS n_above, count(*) FILTER (WHERE category_a IS NOT NULL AND category_a NOT IN (SELECT v FROM vs_category_a)) AS n_unseen FROM new_observations
UNION ALL
SELECT 'category_b' AS column_name, 'categorical' AS role, 12 AS position, count(*) AS n_rows, count(*) FILTER (WHERE category_b IS NULL) AS n_missing, CAST(NULL AS DOUBLE) AS lower_fence, CAST(NULL AS DOUBLE) AS upper_fence, CAST(NULL AS BIGINT) AS n_below, CAST(NULL AS BIGINT) AS n_above, count(*) FILTER (WHERE category_b IS NOT NULL AND category_b NOT IN (SELECT v FROM vs_category_b)) AS n_unseen FROM new_observations
UNION ALL
SELECT 'feature_1', 'numeric', 4, count(*), count(*) FILTER (WHERE CASE WHEN isnan(feature_1) THEN NULL ELSE feature_1 END IS NULL), any_value((a_feature_1 - 1.5e0 * (b_feature_1 - a_feature_1))), any_value((b_feature_1 + 1.5e0 * (b_feature_1 - a_feature_1))), count(*) FILTER (WHERE CASE WHEN isnan(feature_1) THEN NULL ELSE feature_1 END < (a_feature_1 - 1.5e0 * (b_feature_1 - a_feature_1))), count(*) FILTER (WHERE CASE WHEN isnan(feature_1) THEN NULL ELSE feature_1 END > (b_feature_1 + 1.5e0 * (b_feature_1 - a_feature_1))), CAST(NULL AS BIGINT) FROM new_observations, q
UNION ALL
SELECT 'feature_2', 'numeric', 5, count(*), count(*) FILTER (WHERE CASE WHEN isnan(feature_2) THEN NULL ELSE feature_2 END IS NULL), any_value((a_feature_2 - 1.5e0 * (b_feature_2 - a_feature_2))), any_value((b_feature_2 + 1.5e0 * (b_feature_2 - a_feature_2))), count(*) FILTER (WHERE CASE WHEN isnan(feature_2) THEN NULL ELSE feature_2 END < (a_feature_2 - 1.5e0 * (b_feature_2 - a_feature_2))), count(*) FILTER (WHERE CASE WHEN isnan(feature_2) THEN NULL ELSE feature_2 END > (b_feature_2 + 1.5e0 * (b_feature_2 - a_feature_2))), CAST(NULL AS BIGINT) FROM new_observations, q
UNION ALL
SELECT 'feature_3', 'numeric', 6, count(*), count(*) FILTER (WHERE CASE WHEN isnan(feature_3) THEN NULL ELSE feature_3 END IS NULL), any_value((a_feature_3 - 1.5e0 * (b_feature_3 - a_feature_3))), any_value((b_feature_3 + 1.5e0 * (b_feature_3 - a_feature_3))), count(*) FILTER (WHERE CASE WHEN isnan(feature_3) THEN NULL ELSE feature_3 END < (a_feature_3 - 1.5e0 * (b_feature_3 - a_feature_3))), count(*) FILTER (WHERE CASE WHEN isnan(feature_3) THEN NULL ELSE feature_3 END > (b_feature_3 + 1.5e0 * (b_feature_3 - a_feature_3))), CAST(NULL AS BIGINT) FROM new_observations, q
UNION ALL
SELECT 'feature_4', 'numeric', 7, count(*), count(*) FILTER (WHERE CASE WHEN isnan(feature_4) THEN NULL ELSE feature_4 END IS NULL), any_value((a_feature_4 - 1.5e0 * (b_feature_4 - a_feature_4))), any_value((b_feature_4 + 1.5e0 * (b_feature_4 - a_feature_4))), count(*) FILTER (WHERE CASE WHEN isnan(feature_4) THEN NULL ELSE feature_4 END < (a_feature_4 - 1.5e0 * (b_feature_4 - a_feature_4))), count(*) FILTER (WHERE CASE WHEN isnan(feature_4) THEN NULL ELSE feature_4 END > (b_feature_4 + 1.5e0 * (b_feature_4 - a_feature_4))), CAST(NULL AS BIGINT) FROM new_observations, q
UNION ALL
SELECT 'feature_5', 'numeric', 8, count(*), count(*) FILTER (WHERE CASE WHEN isnan(feature_5) THEN NULL ELSE feature_5 END IS NULL), any_value((a_feature_5 - 1.5e0 * (b_feature_5 - a_feature_5))), any_value((b_feature_5 + 1.5e0 * (b_feature_5 - a_feature_5))), count(*) FILTER (WHERE CASE WHEN isnan(feature_5) THEN NULL ELSE feature_5 END < (a_feature_5 - 1.5e0 * (b_feature_5 - a_feature_5))), count(*) FILTER (WHERE CASE WHEN isnan(feature_5) THEN NULL ELSE feature_5 END > (b_feature_5 + 1.5e0 * (b_feature_5 - a_feature_5))), CAST(NULL AS BIGINT) FROM new_observations, q
)
SELECT column_name, role, n_rows, n_missing, CAST(n_missing AS DOUBLE) / n_rows AS missing_share,
       lower_fence, upper_fence, n_below, n_above, CAST(n_below + n_above AS DOUBLE) / n_rows AS outside_share,
       n_unseen, CAST(n_unseen AS DOUBLE) / n_rows AS unseen_share
FROM r ORDER BY position
