-- Each credit curve's knots: distinct tenor years with the mean spread, in ascending order.
WITH q AS (SELECT DISTINCT * FROM credit_quotes),
t AS (SELECT trade_date, issuer, rating, CASE regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 3) WHEN 'D' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0 WHEN 'W' THEN 7e0 * CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0 WHEN 'M' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 12e0 WHEN 'Y' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) END AS x, spread AS y FROM q),
k AS (
  SELECT trade_date, issuer, rating, x, avg(y) AS y FROM t
  WHERE x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y)
  GROUP BY ALL
)
SELECT trade_date, issuer, rating, list({'x': x, 'y': y} ORDER BY x) AS knots, count(*)::INT AS n_knots
FROM k GROUP BY trade_date, issuer, rating
