-- One long data-quality report of the credit quotes: size, spread profile, distribution, rating and tenor counts.
WITH prof AS (
  SELECT 'credit_quotes' AS t, count(spread) AS non_null_count, count_if(spread IS NULL) AS null_count,
         count_if(spread IS NULL) * 100e0 / count(*) AS null_pct,
         avg(spread) FILTER (WHERE NOT isnan(spread)) AS mean, stddev_samp(spread) FILTER (WHERE NOT isnan(spread)) AS stddev,
         min(spread) FILTER (WHERE NOT isnan(spread)) AS min, max(spread) FILTER (WHERE NOT isnan(spread)) AS max
  FROM credit_quotes
), hist AS (
  WITH v AS (SELECT spread AS v FROM credit_quotes WHERE spread IS NOT NULL AND NOT isnan(spread)),
  s AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
  bins AS (
    SELECT b AS bin, lo + (b - 1) * ((hi - lo) / 10e0) AS lower,
           CASE WHEN hi = lo THEN lo ELSE lo + b * ((hi - lo) / 10e0) END AS upper, lo, hi
    FROM s, range(1, 11) r(b) WHERE lo IS NOT NULL AND (hi > lo OR b = 1)
  )
  SELECT CAST(bin AS INT) AS bin, lower, upper,
         (SELECT count(*) FROM v WHERE (bins.hi = bins.lo)
            OR (v.v >= bins.lower AND (v.v < bins.lo + bins.bin * ((bins.hi - bins.lo) / 10e0) OR (bins.bin = 10 AND v.v = bins.hi)))) AS count
  FROM bins
)
SELECT 'summary' AS section, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS metric, CAST(NULL AS VARCHAR) AS item,
       CAST(count(*) AS DOUBLE) AS value FROM credit_quotes
UNION ALL SELECT 'summary', NULL, 'column_count', NULL, 8e0
UNION ALL SELECT 'numeric', 'spread', 'non_null_count', NULL, CAST(non_null_count AS DOUBLE) FROM prof
UNION ALL SELECT 'numeric', 'spread', 'null_count', NULL, CAST(null_count AS DOUBLE) FROM prof
UNION ALL SELECT 'numeric', 'spread', 'null_pct', NULL, null_pct FROM prof
UNION ALL SELECT 'numeric', 'spread', 'mean', NULL, mean FROM prof
UNION ALL SELECT 'numeric', 'spread', 'stddev', NULL, stddev FROM prof
UNION ALL SELECT 'numeric', 'spread', 'min', NULL, min FROM prof
UNION ALL SELECT 'numeric', 'spread', 'max', NULL, max FROM prof
UNION ALL SELECT 'distribution', 'spread', 'count', CAST(bin AS VARCHAR), CAST(count AS DOUBLE) FROM hist
UNION ALL SELECT 'categorical', 'rating', 'count', rating, CAST(count(*) AS DOUBLE) FROM credit_quotes GROUP BY rating
UNION ALL SELECT 'categorical', 'tenor', 'count', tenor, CAST(count(*) AS DOUBLE) FROM credit_quotes GROUP BY tenor
