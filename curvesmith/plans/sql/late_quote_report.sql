-- Rows loaded on a later day than their quote date, per quote table and date.
SELECT 'credit_quotes' AS table_name, trade_date AS quote_date, count(*) AS row_count,
       count_if(CAST(load_timestamp AS DATE) > trade_date) AS late_count,
       count_if(CAST(load_timestamp AS DATE) > trade_date) * 100e0 / count(*) AS late_pct,
       max(greatest(CAST(load_timestamp AS DATE) - trade_date, 0)) AS max_delay_days
FROM credit_quotes WHERE trade_date IS NOT NULL GROUP BY trade_date
UNION ALL
SELECT 'ir_quotes' AS table_name, trade_date AS quote_date, count(*) AS row_count,
       count_if(CAST(load_timestamp AS DATE) > trade_date) AS late_count,
       count_if(CAST(load_timestamp AS DATE) > trade_date) * 100e0 / count(*) AS late_pct,
       max(greatest(CAST(load_timestamp AS DATE) - trade_date, 0)) AS max_delay_days
FROM ir_quotes WHERE trade_date IS NOT NULL GROUP BY trade_date
UNION ALL
SELECT 'fx_quotes' AS table_name, trade_date AS quote_date, count(*) AS row_count,
       count_if(CAST(load_timestamp AS DATE) > trade_date) AS late_count,
       count_if(CAST(load_timestamp AS DATE) > trade_date) * 100e0 / count(*) AS late_pct,
       max(greatest(CAST(load_timestamp AS DATE) - trade_date, 0)) AS max_delay_days
FROM fx_quotes WHERE trade_date IS NOT NULL GROUP BY trade_date
UNION ALL
SELECT 'fx_vol_quotes' AS table_name, valuation_date AS quote_date, count(*) AS row_count,
       count_if(CAST(load_timestamp AS DATE) > valuation_date) AS late_count,
       count_if(CAST(load_timestamp AS DATE) > valuation_date) * 100e0 / count(*) AS late_pct,
       max(greatest(CAST(load_timestamp AS DATE) - valuation_date, 0)) AS max_delay_days
FROM fx_vol_quotes WHERE valuation_date IS NOT NULL GROUP BY valuation_date
UNION ALL
SELECT 'inflation_fixings' AS table_name, valuation_date AS quote_date, count(*) AS row_count,
       count_if(CAST(load_timestamp AS DATE) > valuation_date) AS late_count,
       count_if(CAST(load_timestamp AS DATE) > valuation_date) * 100e0 / count(*) AS late_pct,
       max(greatest(CAST(load_timestamp AS DATE) - valuation_date, 0)) AS max_delay_days
FROM inflation_fixings WHERE valuation_date IS NOT NULL GROUP BY valuation_date
UNION ALL
SELECT 'option_quotes' AS table_name, trade_date AS quote_date, count(*) AS row_count,
       count_if(CAST(load_timestamp AS DATE) > trade_date) AS late_count,
       count_if(CAST(load_timestamp AS DATE) > trade_date) * 100e0 / count(*) AS late_pct,
       max(greatest(CAST(load_timestamp AS DATE) - trade_date, 0)) AS max_delay_days
FROM option_quotes WHERE trade_date IS NOT NULL GROUP BY trade_date
