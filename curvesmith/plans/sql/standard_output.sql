-- Survival curves in the standard long output with the run timestamp.
WITH q AS (SELECT DISTINCT * FROM credit_quotes),
t AS (SELECT trade_date, issuer, rating, spread, CASE regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 3) WHEN 'D' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0 WHEN 'W' THEN 7e0 * CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0 WHEN 'M' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 12e0 WHEN 'Y' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) END AS tenor_y FROM q),
p AS (
  SELECT trade_date, issuer || '_' || rating AS curve_name, tenor_y AS tenor, avg(spread) AS spread
  FROM t WHERE rating IS NOT NULL AND spread IS NOT NULL AND NOT isnan(spread) AND tenor_y IS NOT NULL
  GROUP BY trade_date, issuer, rating, tenor_y
)
SELECT curve_name, tenor, exp(-(spread / 10000e0 / (1e0 - 0.4e0)) * tenor) AS value, CAST(NULL AS VARCHAR) AS currency,
       trade_date, TIMESTAMP '2026-01-01 00:00:00' AS last_updated
FROM p
