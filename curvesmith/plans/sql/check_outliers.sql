-- Credit spreads whose whole-table z-score exceeds 3.
WITH s AS (
  SELECT avg(spread) AS m, stddev_samp(spread) AS sd FROM credit_quotes WHERE spread IS NOT NULL AND NOT isnan(spread)
), z AS (
  SELECT CASE WHEN spread IS NOT NULL AND NOT isnan(spread) AND sd <> 0 THEN abs(spread - m) / sd END AS zscore
  FROM credit_quotes, s
)
SELECT 'anomalies' AS rule, 'spread' AS column_name, count_if(zscore > 3) AS violations,
       count_if(zscore > 3) = 0 AS passed
FROM z
