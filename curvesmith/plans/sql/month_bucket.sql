-- First day of the trade month of each rate quote.
SELECT quote_id, trade_date, CAST(date_trunc('month', trade_date) AS DATE) AS monthlydate FROM ir_quotes
