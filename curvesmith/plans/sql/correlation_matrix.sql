-- Pearson correlation between each pair of strike_price, forward_price and premium.
WITH p AS (
  SELECT 'strike_price' AS column_a, 'forward_price' AS column_b, strike_price AS a, forward_price AS b FROM option_quotes
  UNION ALL SELECT 'strike_price', 'premium', strike_price, premium FROM option_quotes
  UNION ALL SELECT 'forward_price', 'premium', forward_price, premium FROM option_quotes
), v AS (
  SELECT * FROM p WHERE a IS NOT NULL AND NOT isnan(a) AND b IS NOT NULL AND NOT isnan(b)
)
SELECT column_a, column_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(a) > 0 AND var_pop(b) > 0 THEN corr(a, b) END AS correlation
FROM v GROUP BY column_a, column_b
