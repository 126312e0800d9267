-- Credit quotes dated before 2024-02-01 or after 2025-11-30.
SELECT 'date_range' AS rule, 'trade_date' AS column_name,
       count_if(trade_date < DATE '2024-02-01' OR trade_date > DATE '2025-11-30') AS violations,
       count_if(trade_date < DATE '2024-02-01' OR trade_date > DATE '2025-11-30') = 0 AS passed
FROM credit_quotes
