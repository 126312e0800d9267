-- Signed days and ACT/365 year fractions from each bond mark's date to its maturity.
WITH b AS (
  SELECT instrument_id,
         CASE WHEN regexp_matches(as_of_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(as_of_date, '%Y-%m-%d') AS DATE) END AS as_of_date,
         CASE WHEN regexp_matches(maturity_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(maturity_date, '%Y-%m-%d') AS DATE) END AS maturity_date
  FROM instrument_marks WHERE lower(trim(instrument_type)) = 'bond'
)
SELECT instrument_id, as_of_date, maturity_date, CAST(maturity_date - as_of_date AS INT) AS days,
       (maturity_date - as_of_date) / 365e0 AS year_fraction
FROM b
