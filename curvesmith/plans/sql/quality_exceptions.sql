-- Every rate, FX and credit quote that breaks an input rule of its class, judged over the whole table.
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
  SELECT c, col, avg(v) AS m, stddev_samp(v) AS sd FROM x WHERE NOT isnan(v) GROUP BY ALL
), broken AS (
  SELECT c, quote_id, trade_date, 'missing_values' AS rule FROM q WHERE missing
  UNION ALL
  SELECT c, quote_id, trade_date, col || '_range' FROM x WHERE v IS NOT NULL AND (isnan(v) OR v < lo OR v > hi)
  UNION ALL
  SELECT x.c, quote_id, trade_date, x.col || '_anomalies' FROM x JOIN s ON x.c = s.c AND x.col = s.col
  WHERE NOT isnan(v) AND sd <> 0 AND abs(v - m) / sd > 3
  UNION ALL
  SELECT c, quote_id, trade_date, 'duplicates'
  FROM q QUALIFY row_number() OVER (PARTITION BY c, trade_date, curve, tenor ORDER BY load_timestamp, quote_id) > 1
  UNION ALL
  SELECT t.c, quote_id, trade_date, col || '_monotonic'
  FROM (SELECT *, v < lag(v) OVER (PARTITION BY c, trade_date, curve ORDER BY ty, v, load_timestamp, quote_id) AS bad
        FROM q WHERE v IS NOT NULL AND NOT isnan(v) AND ty IS NOT NULL) t JOIN named ON t.c = named.c
  WHERE bad
)
SELECT c AS asset_class, quote_id, trade_date, rule, count(*) AS violations FROM broken GROUP BY ALL
