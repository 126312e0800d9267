-- Instrument marks with a valid yyyy-mm-dd mark date, dates typed and the type normalised.
WITH m AS (
  SELECT *, CASE WHEN regexp_matches(as_of_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN CAST(try_strptime(as_of_date, '%Y-%m-%d') AS DATE) END AS as_of
  FROM instrument_marks
)
SELECT instrument_id, lower(trim(instrument_type)) AS instrument_type, currency, as_of AS as_of_date,
       CASE WHEN regexp_matches(maturity_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN CAST(try_strptime(maturity_date, '%Y-%m-%d') AS DATE) END AS maturity_date,
       yield, price,
       CASE WHEN regexp_matches(expiry_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN CAST(try_strptime(expiry_date, '%Y-%m-%d') AS DATE) END AS expiry_date,
       strike, volatility
FROM m WHERE as_of IS NOT NULL
