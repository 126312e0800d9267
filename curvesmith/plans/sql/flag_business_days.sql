-- Each rate quote flagged by whether its trade date is a TGT business day.
WITH hol AS (SELECT DISTINCT holiday_date FROM holiday_calendar WHERE calendar_code = 'TGT')
SELECT q.quote_id, q.trade_date,
       CASE WHEN q.trade_date IS NULL THEN NULL ELSE isodow(q.trade_date) <= 5 AND h.holiday_date IS NULL END AS is_business_day
FROM ir_quotes q LEFT JOIN hol h ON q.trade_date = h.holiday_date
