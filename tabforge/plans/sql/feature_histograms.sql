-- Thirty equal-width bins of the first six numeric non-id columns; the last bin holds the maximum.
SELECT 'feature_1' AS column_name, g.bin, g.lo + (g.bin - 1) * g.w AS bin_low, g.lo + g.bin * g.w AS bin_high,
       CAST(count(x.v) AS BIGINT) AS count
FROM (SELECT lo, (hi - lo) / 30 AS w, b.bin FROM (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5e0 ELSE min(v) END AS lo,
                                                         CASE WHEN min(v) = max(v) THEN max(v) + 0.5e0 ELSE max(v) END AS hi
                                                  FROM (SELECT CASE WHEN isnan(feature_1) THEN NULL ELSE feature_1 END AS v FROM observations) WHERE v IS NOT NULL) r,
             (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31)) b WHERE lo IS NOT NULL) g
LEFT JOIN (SELECT CASE WHEN isnan(feature_1) THEN NULL ELSE feature_1 END AS v FROM observations) x
  ON x.v IS NOT NULL
 AND x.v >= g.lo + (g.bin - 1) * g.w
 AND (x.v < g.lo + g.bin * g.w OR (g.bin = 30))
 AND (g.bin = 1 OR x.v >= g.lo + (g.bin - 1) * g.w)
GROUP BY g.bin, g.lo, g.w
UNION ALL
SELECT 'feature_2' AS column_name, g.bin, g.lo + (g.bin - 1) * g.w AS bin_low, g.lo + g.bin * g.w AS bin_high,
       CAST(count(x.v) AS BIGINT) AS count
FROM (SELECT lo, (hi - lo) / 30 AS w, b.bin FROM (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5e0 ELSE min(v) END AS lo,
                                                         CASE WHEN min(v) = max(v) THEN max(v) + 0.5e0 ELSE max(v) END AS hi
                                                  FROM (SELECT CASE WHEN isnan(feature_2) THEN NULL ELSE feature_2 END AS v FROM observations) WHERE v IS NOT NULL) r,
             (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31)) b WHERE lo IS NOT NULL) g
LEFT JOIN (SELECT CASE WHEN isnan(feature_2) THEN NULL ELSE feature_2 END AS v FROM observations) x
  ON x.v IS NOT NULL
 AND x.v >= g.lo + (g.bin - 1) * g.w
 AND (x.v < g.lo + g.bin * g.w OR (g.bin = 30))
 AND (g.bin = 1 OR x.v >= g.lo + (g.bin - 1) * g.w)
GROUP BY g.bin, g.lo, g.w
UNION ALL
SELECT 'feature_3' AS column_name, g.bin, g.lo + (g.bin - 1) * g.w AS bin_low, g.lo + g.bin * g.w AS bin_high,
       CAST(count(x.v) AS BIGINT) AS count
FROM (SELECT lo, (hi - lo) / 30 AS w, b.bin FROM (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5e0 ELSE min(v) END AS lo,
                                                         CASE WHEN min(v) = max(v) THEN max(v) + 0.5e0 ELSE max(v) END AS hi
                                                  FROM (SELECT CASE WHEN isnan(feature_3) THEN NULL ELSE feature_3 END AS v FROM observations) WHERE v IS NOT NULL) r,
             (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31)) b WHERE lo IS NOT NULL) g
LEFT JOIN (SELECT CASE WHEN isnan(feature_3) THEN NULL ELSE feature_3 END AS v FROM observations) x
  ON x.v IS NOT NULL
 AND x.v >= g.lo + (g.bin - 1) * g.w
 AND (x.v < g.lo + g.bin * g.w OR (g.bin = 30))
 AND (g.bin = 1 OR x.v >= g.lo + (g.bin - 1) * g.w)
GROUP BY g.bin, g.lo, g.w
UNION ALL
SELECT 'feature_4' AS column_name, g.bin, g.lo + (g.bin - 1) * g.w AS bin_low, g.lo + g.bin * g.w AS bin_high,
       CAST(count(x.v) AS BIGINT) AS count
FROM (SELECT lo, (hi - lo) / 30 AS w, b.bin FROM (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5e0 ELSE min(v) END AS lo,
                                                         CASE WHEN min(v) = max(v) THEN max(v) + 0.5e0 ELSE max(v) END AS hi
                                                  FROM (SELECT CASE WHEN isnan(feature_4) THEN NULL ELSE feature_4 END AS v FROM observations) WHERE v IS NOT NULL) r,
             (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31)) b WHERE lo IS NOT NULL) g
LEFT JOIN (SELECT CASE WHEN isnan(feature_4) THEN NULL ELSE feature_4 END AS v FROM observations) x
  ON x.v IS NOT NULL
 AND x.v >= g.lo + (g.bin - 1) * g.w
 AND (x.v < g.lo + g.bin * g.w OR (g.bin = 30))
 AND (g.bin = 1 OR x.v >= g.lo + (g.bin - 1) * g.w)
GROUP BY g.bin, g.lo, g.w
UNION ALL
SELECT 'feature_5' AS column_name, g.bin, g.lo + (g.bin - 1) * g.w AS bin_low, g.lo + g.bin * g.w AS bin_high,
       CAST(count(x.v) AS BIGINT) AS count
FROM (SELECT lo, (hi - lo) / 30 AS w, b.bin FROM (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5e0 ELSE min(v) END AS lo,
                                                         CASE WHEN min(v) = max(v) THEN max(v) + 0.5e0 ELSE max(v) END AS hi
                                                  FROM (SELECT CASE WHEN isnan(feature_5) THEN NULL ELSE feature_5 END AS v FROM observations) WHERE v IS NOT NULL) r,
             (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31)) b WHERE lo IS NOT NULL) g
LEFT JOIN (SELECT CASE WHEN isnan(feature_5) THEN NULL ELSE feature_5 END AS v FROM observations) x
  ON x.v IS NOT NULL
 AND x.v >= g.lo + (g.bin - 1) * g.w
 AND (x.v < g.lo + g.bin * g.w OR (g.bin = 30))
 AND (g.bin = 1 OR x.v >= g.lo + (g.bin - 1) * g.w)
GROUP BY g.bin, g.lo, g.w
UNION ALL
SELECT 'sparse_reading' AS column_name, g.bin, g.lo + (g.bin - 1) * g.w AS bin_low, g.lo + g.bin * g.w AS bin_high,
       CAST(count(x.v) AS BIGINT) AS count
FROM (SELECT lo, (hi - lo) / 30 AS w, b.bin FROM (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5e0 ELSE min(v) END AS lo,
                                                         CASE WHEN min(v) = max(v) THEN max(v) + 0.5e0 ELSE max(v) END AS hi
                                                  FROM (SELECT CASE WHEN isnan(sparse_reading) THEN NULL ELSE sparse_reading END AS v FROM observations) WHERE v IS NOT NULL) r,
             (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31)) b WHERE lo IS NOT NULL) g
LEFT JOIN (SELECT CASE WHEN isnan(sparse_reading) THEN NULL ELSE sparse_reading END AS v FROM observations) x
  ON x.v IS NOT NULL
 AND x.v >= g.lo + (g.bin - 1) * g.w
 AND (x.v < g.lo + g.bin * g.w OR (g.bin = 30))
 AND (g.bin = 1 OR x.v >= g.lo + (g.bin - 1) * g.w)
GROUP BY g.bin, g.lo, g.w
