-- Each bond mark's yield over the latest swap curve of its currency, at its maturity, in basis points.
WITH bonds AS (
  SELECT DISTINCT instrument_id, lower(trim(instrument_type)) AS instrument_type, currency, CAST(as_of_date AS DATE) AS as_of_date,
         TRY_CAST(CASE WHEN regexp_full_match(maturity_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN maturity_date END AS DATE) AS maturity_date,
         yield, price, CASE WHEN regexp_full_match(expiry_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN expiry_date END AS expiry_date,
         strike, volatility
  FROM instrument_marks
  WHERE regexp_full_match(as_of_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(as_of_date AS DATE) IS NOT NULL
    AND lower(trim(instrument_type)) = 'bond' AND currency IS NOT NULL AND yield IS NOT NULL AND NOT isnan(yield)
), b AS (SELECT *, (maturity_date - as_of_date) / 365e0 AS x FROM bonds WHERE maturity_date > as_of_date), points AS (
  SELECT trade_date, currency, value AS y, CASE regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 3) WHEN 'D' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0
              WHEN 'W' THEN 7e0 * CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0
              WHEN 'M' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 12e0 WHEN 'Y' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) END AS x
  FROM (SELECT DISTINCT * FROM ir_quotes WHERE instrument_type = 'SWAP' AND currency IS NOT NULL)
), k AS (
  SELECT trade_date, currency, x, avg(y) AS y FROM points WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(y) GROUP BY ALL
), curve AS (
  SELECT trade_date, currency, list(x ORDER BY x) AS xs, list(y ORDER BY x) AS ys FROM k GROUP BY ALL
), j AS (
  SELECT b.*, c.trade_date AS curve_date, c.xs, c.ys, len(list_filter(c.xs, lambda v: v <= b.x)) AS i
  FROM b ASOF LEFT JOIN curve c ON b.currency = c.currency AND b.as_of_date >= c.trade_date
), r AS (
  SELECT *, CASE WHEN i = 0 THEN ys[1] WHEN i = len(xs) THEN ys[i]
                 ELSE ys[i] + (ys[i + 1] - ys[i]) * ((x - xs[i]) / (xs[i + 1] - xs[i])) END AS swap_rate FROM j
)
SELECT instrument_id, currency, as_of_date, maturity_date, yield, price, curve_date, swap_rate, (yield - swap_rate) * 10000 AS spread_bp
FROM r
