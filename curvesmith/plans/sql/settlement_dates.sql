-- Each distinct rate-quote trade date moved on by two TGT business days.
WITH t AS (SELECT DISTINCT trade_date FROM ir_quotes WHERE trade_date IS NOT NULL),
hol AS (SELECT DISTINCT holiday_date FROM holiday_calendar WHERE calendar_code = 'TGT'),
b AS (
  SELECT CAST(g.d AS DATE) AS d FROM (SELECT min(trade_date) - 60 AS lo, max(trade_date) + 60 AS hi FROM t) s,
       generate_series(s.lo, s.hi, INTERVAL 1 DAY) g(d)
  WHERE isodow(CAST(g.d AS DATE)) <= 5 AND CAST(g.d AS DATE) NOT IN (SELECT holiday_date FROM hol)
), ranked AS (
  SELECT t.trade_date, b.d, row_number() OVER (PARTITION BY t.trade_date ORDER BY b.d) AS k
  FROM t JOIN b ON b.d > t.trade_date AND b.d <= t.trade_date + 30
)
SELECT trade_date, d AS settlement_date FROM ranked WHERE k = 2
