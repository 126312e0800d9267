-- Whole-table absolute z-score of each credit quote's spread.
WITH s AS (
  SELECT avg(spread) AS m, stddev_samp(spread) AS sd FROM credit_quotes WHERE spread IS NOT NULL AND NOT isnan(spread)
)
SELECT quote_id, spread,
       CASE WHEN spread IS NOT NULL AND NOT isnan(spread) AND sd <> 0 THEN abs(spread - m) / sd END AS zscore
FROM credit_quotes, s
