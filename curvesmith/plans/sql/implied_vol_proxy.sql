-- Implied volatility proxy sqrt(ln(m)^2 / 2T) of each option quote.
WITH a AS (
  SELECT quote_id, trade_date, expiry_date, strike_price, forward_price,
         CASE WHEN forward_price <> 0 THEN strike_price / forward_price END AS moneyness,
         (expiry_date - trade_date) / 365e0 AS time_to_expiry
  FROM option_quotes
)
SELECT *, CASE WHEN moneyness > 0 AND time_to_expiry > 0
               THEN sqrt(pow(ln(moneyness), 2) / (2e0 * time_to_expiry)) END AS implied_vol
FROM a
