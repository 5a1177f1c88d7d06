-- The labelled table cleaned into model-ready rows. sparse_reading and note are
-- the columns missing on more than half of the rows of these tables, so they are dropped.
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
c AS (SELECT row_id, observed_at, loaded_at, target, site, category_a, category_b, CASE WHEN feature_1 < (a_feature_1 - 1.5e0 * (b_feature_1 - a_feature_1)) THEN (a_feature_1 - 1.5e0 * (b_feature_1 - a_feature_1)) WHEN feature_1 > (b_feature_1 + 1.5e0 * (b_feature_1 - a_feature_1)) THEN (b_feature_1 + 1.5e0 * (b_feature_1 - a_feature_1)) ELSE feature_1 END AS feature_1, CASE WHEN feature_2 < (a_feature_2 - 1.5e0 * (b_feature_2 - a_feature_2)) THEN (a_feature_2 - 1.5e0 * (b_feature_2 - a_feature_2)) WHEN feature_2 > (b_feature_2 + 1.5e0 * (b_feature_2 - a_feature_2)) THEN (b_feature_2 + 1.5e0 * (b_feature_2 - a_feature_2)) ELSE feature_2 END AS feature_2, CASE WHEN feature_3 < (a_feature_3 - 1.5e0 * (b_feature_3 - a_feature_3)) THEN (a_feature_3 - 1.5e0 * (b_feature_3 - a_feature_3)) WHEN feature_3 > (b_feature_3 + 1.5e0 * (b_feature_3 - a_feature_3)) THEN (b_feature_3 + 1.5e0 * (b_feature_3 - a_feature_3)) ELSE feature_3 END AS feature_3, CASE WHEN feature_4 < (a_feature_4 - 1.5e0 * (b_feature_4 - a_feature_4)) THEN (a_feature_4 - 1.5e0 * (b_feature_4 - a_feature_4)) WHEN feature_4 > (b_feature_4 + 1.5e0 * (b_feature_4 - a_feature_4)) THEN (b_feature_4 + 1.5e0 * (b_feature_4 - a_feature_4)) ELSE feature_4 END AS feature_4, CASE WHEN feature_5 < (a_feature_5 - 1.5e0 * (b_feature_5 - a_feature_5)) THEN (a_feature_5 - 1.5e0 * (b_feature_5 - a_feature_5)) WHEN feature_5 > (b_feature_5 + 1.5e0 * (b_feature_5 - a_feature_5)) THEN (b_feature_5 + 1.5e0 * (b_feature_5 - a_feature_5)) ELSE feature_5 END AS feature_5 FROM f, q),
s AS (SELECT avg(feature_1) AS mu_feature_1, CASE WHEN stddev_pop(feature_1) = 0 THEN 1.0e0 ELSE stddev_pop(feature_1) END AS sd_feature_1,
       avg(feature_2) AS mu_feature_2, CASE WHEN stddev_pop(feature_2) = 0 THEN 1.0e0 ELSE stddev_pop(feature_2) END AS sd_feature_2,
       avg(feature_3) AS mu_feature_3, CASE WHEN stddev_pop(feature_3) = 0 THEN 1.0e0 ELSE stddev_pop(feature_3) END AS sd_feature_3,
       avg(feature_4) AS mu_feature_4, CASE WHEN stddev_pop(feature_4) = 0 THEN 1.0e0 ELSE stddev_pop(feature_4) END AS sd_feature_4,
       avg(feature_5) AS mu_feature_5, CASE WHEN stddev_pop(feature_5) = 0 THEN 1.0e0 ELSE stddev_pop(feature_5) END AS sd_feature_5 FROM c),
v_site AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code FROM (SELECT DISTINCT site AS v FROM f)),
v_category_a AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code FROM (SELECT DISTINCT category_a AS v FROM f)),
v_category_b AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code FROM (SELECT DISTINCT category_b AS v FROM f))
SELECT row_id, (SELECT code FROM v_site WHERE v_site.v = c.site) AS site, observed_at, loaded_at, (feature_1 - mu_feature_1) / sd_feature_1 AS feature_1, (feature_2 - mu_feature_2) / sd_feature_2 AS feature_2, (feature_3 - mu_feature_3) / sd_feature_3 AS feature_3, (feature_4 - mu_feature_4) / sd_feature_4 AS feature_4, (feature_5 - mu_feature_5) / sd_feature_5 AS feature_5, (SELECT code FROM v_category_a WHERE v_category_a.v = c.category_a) AS category_a, (SELECT code FROM v_category_b WHERE v_category_b.v = c.category_b) AS category_b, target
FROM c, s
