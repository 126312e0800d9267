-- Credit spreads below the previous spread of their curve in tenor order.
WITH t AS (
  SELECT trade_date, issuer, rating, spread, CASE regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 3) WHEN 'D' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0 WHEN 'W' THEN 7e0 * CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0 WHEN 'M' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 12e0 WHEN 'Y' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) END AS ty FROM credit_quotes
), ordered AS (
  SELECT spread, lag(spread) OVER (PARTITION BY trade_date, issuer, rating ORDER BY ty, spread) AS prev
  FROM t WHERE spread IS NOT NULL AND NOT isnan(spread) AND ty IS NOT NULL
)
SELECT 'monotonic' AS rule, 'spread' AS column_name, count_if(spread < prev) AS violations,
       count_if(spread < prev) = 0 AS passed
FROM ordered
