-- Each distinct rate-quote trade date with the last TGT business day strictly before it.
WITH t AS (SELECT DISTINCT trade_date FROM ir_quotes WHERE trade_date IS NOT NULL),
hol AS (SELECT DISTINCT holiday_date FROM holiday_calendar WHERE calendar_code = 'TGT'),
b AS (
  SELECT CAST(g.d AS DATE) AS d FROM (SELECT min(trade_date) - 60 AS lo, max(trade_date) + 60 AS hi FROM t) s,
       generate_series(s.lo, s.hi, INTERVAL 1 DAY) g(d)
  WHERE isodow(CAST(g.d AS DATE)) <= 5 AND CAST(g.d AS DATE) NOT IN (SELECT holiday_date FROM hol)
)
SELECT t.trade_date, max(b.d) FILTER (WHERE b.d < t.trade_date) AS previous_business_day
FROM t, b GROUP BY t.trade_date
