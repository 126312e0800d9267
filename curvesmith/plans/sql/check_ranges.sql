-- Credit spreads outside [0, 10000] or NaN.
SELECT 'range' AS rule, 'spread' AS column_name, count(*) AS violations, count(*) = 0 AS passed
FROM credit_quotes WHERE spread IS NOT NULL AND (isnan(spread) OR spread < 0 OR spread > 10000)
