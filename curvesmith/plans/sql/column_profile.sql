-- Counts, missing share and statistics of every numeric quote column.
WITH cols AS (
  SELECT 'credit_quotes' AS table_name, 'spread' AS column_name, spread AS v FROM credit_quotes
  UNION ALL SELECT 'ir_quotes', 'value', value FROM ir_quotes
  UNION ALL SELECT 'fx_quotes', 'spot_rate', spot_rate FROM fx_quotes
  UNION ALL SELECT 'fx_quotes', 'forward_points', forward_points FROM fx_quotes
  UNION ALL SELECT 'fx_vol_quotes', 'delta', delta FROM fx_vol_quotes
  UNION ALL SELECT 'fx_vol_quotes', 'volatility', volatility FROM fx_vol_quotes
  UNION ALL SELECT 'inflation_fixings', 'forward_years', forward_years FROM inflation_fixings
  UNION ALL SELECT 'inflation_fixings', 'index_value', index_value FROM inflation_fixings
  UNION ALL SELECT 'option_quotes', 'strike_price', strike_price FROM option_quotes
  UNION ALL SELECT 'option_quotes', 'forward_price', forward_price FROM option_quotes
  UNION ALL SELECT 'option_quotes', 'premium', premium FROM option_quotes
)
SELECT table_name, column_name, count(v) AS non_null_count, count_if(v IS NULL) AS null_count,
       count_if(v IS NULL) * 100e0 / count(*) AS null_pct,
       avg(v) FILTER (WHERE NOT isnan(v)) AS mean, stddev_samp(v) FILTER (WHERE NOT isnan(v)) AS stddev,
       min(v) FILTER (WHERE NOT isnan(v)) AS min, max(v) FILTER (WHERE NOT isnan(v)) AS max
FROM cols GROUP BY table_name, column_name
