-- Every trade date of the rate, FX and credit quotes judged by each input rule, from that date's rows alone.
WITH q AS (
  -- One row per stored quote: its class, curve, tenor in years, whether a required column is missing, and the ordered value.
  SELECT *, CASE regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 3) WHEN 'D' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0
              WHEN 'W' THEN 7e0 * CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0
              WHEN 'M' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 12e0 WHEN 'Y' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) END AS ty
  FROM (
    SELECT 'IR' AS c, trade_date, [instrument_type, currency] AS curve, tenor, value AS v, quote_id, load_timestamp,
           tenor IS NULL OR instrument_type IS NULL OR currency IS NULL OR value IS NULL OR source IS NULL AS missing
    FROM ir_quotes
    UNION ALL
    SELECT 'FX', trade_date, [currency_pair], tenor, forward_points, quote_id, load_timestamp,
           tenor IS NULL OR currency_pair IS NULL OR spot_rate IS NULL OR forward_points IS NULL OR source IS NULL
    FROM fx_quotes
    UNION ALL
    SELECT 'CREDIT', trade_date, [issuer, rating], tenor, spread, quote_id, load_timestamp,
           tenor IS NULL OR issuer IS NULL OR rating IS NULL OR spread IS NULL OR source IS NULL
    FROM credit_quotes
  )
), x AS (
  -- One row per stored quote and checked value column with its inclusive bounds.
  SELECT 'IR' AS c, trade_date, quote_id, 'value' AS col, value AS v, -0.05 AS lo, 0.2 AS hi FROM ir_quotes
  UNION ALL SELECT 'FX', trade_date, quote_id, 'spot_rate', spot_rate, 0.001, 1000 FROM fx_quotes
  UNION ALL SELECT 'FX', trade_date, quote_id, 'forward_points', forward_points, -10000, 10000 FROM fx_quotes
  UNION ALL SELECT 'CREDIT', trade_date, quote_id, 'spread', spread, 0, 10000 FROM credit_quotes
), named AS (
  SELECT * FROM (VALUES ('IR', 'value'), ('FX', 'forward_points'), ('CREDIT', 'spread')) AS t(c, col)
), s AS (
  SELECT c, trade_date, col, avg(v) AS m, stddev_samp(v) AS sd FROM x WHERE NOT isnan(v) GROUP BY ALL
), turns AS (
  SELECT c, trade_date, v < lag(v) OVER (PARTITION BY c, trade_date, curve ORDER BY ty, v) AS bad
  FROM q WHERE v IS NOT NULL AND NOT isnan(v) AND ty IS NOT NULL
), r AS (
  SELECT trade_date, c, 'missing_values' AS rule, count_if(missing) AS violations FROM q GROUP BY ALL
  UNION ALL
  SELECT trade_date, c, 'duplicates', CAST(sum(n - 1) AS BIGINT)
  FROM (SELECT trade_date, c, count(*) AS n FROM q GROUP BY trade_date, c, curve, tenor) GROUP BY ALL
  UNION ALL
  SELECT trade_date, c, col || '_range', count_if(v IS NOT NULL AND (isnan(v) OR v < lo OR v > hi)) FROM x GROUP BY ALL
  UNION ALL
  SELECT x.trade_date, x.c, x.col || '_anomalies', count_if(NOT isnan(v) AND sd <> 0 AND abs(v - m) / sd > 3)
  FROM x LEFT JOIN s ON x.c = s.c AND x.trade_date = s.trade_date AND x.col = s.col GROUP BY ALL
  UNION ALL
  SELECT d.trade_date, d.c, col || '_monotonic', coalesce(n, 0)
  FROM (SELECT DISTINCT trade_date, c FROM q) d JOIN named ON d.c = named.c
  LEFT JOIN (SELECT trade_date, c, count_if(bad) AS n FROM turns GROUP BY ALL) t ON d.c = t.c AND d.trade_date = t.trade_date
)
SELECT trade_date, c AS asset_class, rule, violations, violations = 0 AS passed FROM r
