-- Discount factors and zero rates bootstrapped from annual swap par rates per currency and day.
WITH RECURSIVE q AS (SELECT DISTINCT * FROM ir_quotes WHERE instrument_type = 'SWAP' AND currency IS NOT NULL),
pts AS (SELECT trade_date, currency, CASE regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 3) WHEN 'D' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0 WHEN 'W' THEN 7e0 * CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0 WHEN 'M' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 12e0 WHEN 'Y' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) END AS x, value AS y FROM q),
k AS (
  SELECT trade_date, currency, x, avg(y) AS y FROM pts
  WHERE x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y) GROUP BY ALL
),
ends AS (
  SELECT trade_date, currency, min(x) AS x_first, arg_min(y, x) AS y_first, max(x) AS x_last, arg_max(y, x) AS y_last,
         CAST(floor(max(x)) AS INT) AS last
  FROM k GROUP BY ALL
),
years AS (SELECT trade_date, currency, x_first, y_first, x_last, y_last, unnest(range(1, last + 1)) AS n FROM ends WHERE last >= 1),
par AS (
  SELECT yr.trade_date, yr.currency, yr.n,
         CASE WHEN yr.n <= yr.x_first THEN yr.y_first WHEN yr.n >= yr.x_last THEN yr.y_last
              ELSE lo.y0 + (hi.y1 - lo.y0) * ((yr.n - lo.x0) / (hi.x1 - lo.x0)) END AS r
  FROM years yr
  LEFT JOIN (SELECT yr2.trade_date, yr2.currency, yr2.n, max(k.x) AS x0, arg_max(k.y, k.x) AS y0
             FROM years yr2 JOIN k ON k.trade_date = yr2.trade_date AND k.currency = yr2.currency AND k.x <= yr2.n
             GROUP BY ALL) lo ON lo.trade_date = yr.trade_date AND lo.currency = yr.currency AND lo.n = yr.n
  LEFT JOIN (SELECT yr2.trade_date, yr2.currency, yr2.n, min(k.x) AS x1, arg_min(k.y, k.x) AS y1
             FROM years yr2 JOIN k ON k.trade_date = yr2.trade_date AND k.currency = yr2.currency AND k.x > yr2.n
             GROUP BY ALL) hi ON hi.trade_date = yr.trade_date AND hi.currency = yr.currency AND hi.n = yr.n
),
boot AS (
  SELECT trade_date, currency, n, r, (1e0 - r * 0e0) / (1e0 + r) AS df, 0e0 + (1e0 - r * 0e0) / (1e0 + r) AS acc
  FROM par WHERE n = 1
  UNION ALL
  SELECT p.trade_date, p.currency, p.n, p.r, (1e0 - p.r * b.acc) / (1e0 + p.r), b.acc + (1e0 - p.r * b.acc) / (1e0 + p.r)
  FROM boot b JOIN par p ON p.trade_date = b.trade_date AND p.currency = b.currency AND p.n = b.n + 1
)
SELECT trade_date, currency || '_SWAP' AS curve_name, CAST(n AS DOUBLE) AS tenor, r AS par_rate, df AS discount_factor,
       CASE WHEN df > 0 THEN -ln(df) / n END AS zero_rate
FROM boot
