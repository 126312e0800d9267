-- Signed delta of each FX volatility quote: negative for option_type exactly 'PUT'.
SELECT quote_id, option_type, delta, CASE WHEN option_type = 'PUT' THEN -delta ELSE delta END AS delta_point
FROM fx_vol_quotes
