-- Moneyness and time to expiry in years of each option quote.
SELECT quote_id, trade_date, expiry_date, strike_price, forward_price,
       CASE WHEN forward_price <> 0 THEN strike_price / forward_price END AS moneyness,
       (expiry_date - trade_date) / 365e0 AS time_to_expiry
FROM option_quotes
