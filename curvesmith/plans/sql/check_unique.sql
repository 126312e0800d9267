-- Credit quotes repeating a (trade_date, tenor, issuer, rating) key already present.
WITH g AS (SELECT count(*) AS n FROM credit_quotes GROUP BY trade_date, tenor, issuer, rating)
SELECT 'unique' AS rule, 'trade_date,tenor,issuer,rating' AS column_name,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations, coalesce(sum(n - 1), 0) = 0 AS passed
FROM g
