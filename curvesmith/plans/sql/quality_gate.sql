-- Whether the credit quotes pass the CREDIT rules, and the first failing rule in checking order.
WITH t AS (SELECT *, CASE regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 3) WHEN 'D' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0 WHEN 'W' THEN 7e0 * CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0 WHEN 'M' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 12e0 WHEN 'Y' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) END AS ty FROM credit_quotes),
s AS (SELECT avg(spread) AS m, stddev_samp(spread) AS sd FROM credit_quotes WHERE spread IS NOT NULL AND NOT isnan(spread)),
g AS (SELECT count(*) AS n FROM credit_quotes GROUP BY trade_date, tenor, issuer, rating),
mono AS (
  SELECT spread, lag(spread) OVER (PARTITION BY trade_date, issuer, rating ORDER BY ty, spread) AS prev
  FROM t WHERE spread IS NOT NULL AND NOT isnan(spread) AND ty IS NOT NULL
),
d AS (SELECT DISTINCT trade_date FROM credit_quotes WHERE trade_date IS NOT NULL),
gaps AS (SELECT trade_date, lead(trade_date) OVER (ORDER BY trade_date) AS nxt FROM d),
r AS (
  SELECT 1 AS rank, 'missing_values' AS rule, count_if(trade_date IS NULL OR tenor IS NULL OR issuer IS NULL OR rating IS NULL
         OR spread IS NULL OR source IS NULL) AS violations FROM credit_quotes
  UNION ALL SELECT 2, 'duplicates', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM g
  UNION ALL SELECT 3, 'spread_range', count_if(spread IS NOT NULL AND (isnan(spread) OR spread < 0 OR spread > 10000)) FROM credit_quotes
  UNION ALL SELECT 4, 'spread_monotonic', count_if(spread < prev) FROM mono
  UNION ALL SELECT 5, 'spread_anomalies', count_if(spread IS NOT NULL AND NOT isnan(spread) AND sd <> 0 AND abs(spread - m) / sd > 3)
  FROM credit_quotes, s
  UNION ALL SELECT 6, 'date_gaps', count_if(nxt - trade_date > 1) FROM gaps
)
SELECT bool_and(violations = 0) AS passed, arg_min(rule, rank) FILTER (WHERE violations <> 0) AS failed_rule FROM r
