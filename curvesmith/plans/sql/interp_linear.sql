-- Credit curves interpolated linearly at 1, 2, 3, 5, 7, 10 years, flat beyond the end knots.
WITH q AS (SELECT DISTINCT * FROM credit_quotes),
t AS (SELECT trade_date, issuer, rating, CASE regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 3) WHEN 'D' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0 WHEN 'W' THEN 7e0 * CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0 WHEN 'M' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 12e0 WHEN 'Y' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) END AS x, spread AS y FROM q),
k AS (
  SELECT trade_date, issuer, rating, x, avg(y) AS y FROM t
  WHERE x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y)
  GROUP BY ALL
),
curves AS (SELECT DISTINCT trade_date, issuer, rating FROM k),
grid AS (SELECT unnest([1e0, 2e0, 3e0, 5e0, 7e0, 10e0]) AS term_years),
targets AS (SELECT * FROM curves, grid),
below AS (
  SELECT tg.trade_date, tg.issuer, tg.rating, tg.term_years, max_by(k.x, k.x) AS x0, max_by(k.y, k.x) AS y0
  FROM targets tg JOIN k ON tg.trade_date = k.trade_date AND tg.issuer = k.issuer
   AND tg.rating IS NOT DISTINCT FROM k.rating AND k.x <= tg.term_years
  GROUP BY ALL
),
above AS (
  SELECT tg.trade_date, tg.issuer, tg.rating, tg.term_years, min_by(k.x, k.x) AS x1, min_by(k.y, k.x) AS y1
  FROM targets tg JOIN k ON tg.trade_date = k.trade_date AND tg.issuer = k.issuer
   AND tg.rating IS NOT DISTINCT FROM k.rating AND k.x >= tg.term_years
  GROUP BY ALL
)
SELECT tg.trade_date, tg.issuer, tg.rating, tg.term_years,
       CASE WHEN b.x0 IS NULL THEN a.y1
            WHEN a.x1 IS NULL THEN b.y0
            WHEN a.x1 = b.x0 THEN b.y0
            ELSE b.y0 + (a.y1 - b.y0) * ((tg.term_years - b.x0) / (a.x1 - b.x0)) END AS interpolated_spread
FROM targets tg
LEFT JOIN below b ON tg.trade_date = b.trade_date AND tg.issuer = b.issuer
  AND tg.rating IS NOT DISTINCT FROM b.rating AND tg.term_years = b.term_years
LEFT JOIN above a ON tg.trade_date = a.trade_date AND tg.issuer = a.issuer
  AND tg.rating IS NOT DISTINCT FROM a.rating AND tg.term_years = a.term_years
