-- Credit quotes keeping only the latest load of each (trade_date, issuer, rating, tenor, source).
SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_date, issuer, rating, tenor, source
                               ORDER BY load_timestamp DESC, quote_id DESC) AS k
  FROM credit_quotes
) WHERE k = 1
