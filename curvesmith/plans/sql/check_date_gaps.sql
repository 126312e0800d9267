-- Gaps of more than one day between consecutive distinct credit quote dates.
WITH d AS (SELECT DISTINCT trade_date FROM credit_quotes WHERE trade_date IS NOT NULL),
n AS (SELECT trade_date, lead(trade_date) OVER (ORDER BY trade_date) AS nxt FROM d)
SELECT 'date_gaps' AS rule, 'trade_date' AS column_name, count_if(nxt - trade_date > 1) AS violations,
       count_if(nxt - trade_date > 1) = 0 AS passed
FROM n
