-- Day-by-day business calendar of each holiday calendar, 2023 to 2027, with a running business-day count.
WITH codes AS (SELECT DISTINCT calendar_code FROM holiday_calendar),
days AS (SELECT calendar_code, CAST(d AS DATE) AS cal_date
         FROM codes, generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) g(d)),
hol AS (SELECT DISTINCT calendar_code, holiday_date FROM holiday_calendar),
flagged AS (
  SELECT d.calendar_code, d.cal_date, isodow(d.cal_date) <= 5 AND h.holiday_date IS NULL AS is_business_day
  FROM days d LEFT JOIN hol h ON d.calendar_code = h.calendar_code AND d.cal_date = h.holiday_date
)
SELECT calendar_code, cal_date, is_business_day,
       CAST(sum(CAST(is_business_day AS INT)) OVER (PARTITION BY calendar_code ORDER BY cal_date) AS INT) AS ordinal
FROM flagged
