-- Row count and date range of each quote table.
SELECT 'credit_quotes' AS table_name, count(*) AS row_count, min(trade_date) AS min_date, max(trade_date) AS max_date FROM credit_quotes
UNION ALL SELECT 'ir_quotes', count(*), min(trade_date), max(trade_date) FROM ir_quotes
UNION ALL SELECT 'fx_quotes', count(*), min(trade_date), max(trade_date) FROM fx_quotes
UNION ALL SELECT 'fx_vol_quotes', count(*), min(valuation_date), max(valuation_date) FROM fx_vol_quotes
UNION ALL SELECT 'inflation_fixings', count(*), min(valuation_date), max(valuation_date) FROM inflation_fixings
UNION ALL SELECT 'option_quotes', count(*), min(trade_date), max(trade_date) FROM option_quotes
