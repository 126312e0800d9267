-- Centred three-point moving average of each credit curve's spreads along tenor.
WITH q AS (SELECT DISTINCT * FROM credit_quotes),
t AS (SELECT quote_id, trade_date, issuer, rating, CASE regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 3) WHEN 'D' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0 WHEN 'W' THEN 7e0 * CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0 WHEN 'M' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 12e0 WHEN 'Y' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) END AS term_years, spread FROM q)
SELECT quote_id, trade_date, issuer, rating, term_years, spread,
       avg(spread) OVER (PARTITION BY trade_date, issuer, rating ORDER BY term_years, spread, quote_id
                         ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS smoothed_spread
FROM t WHERE spread IS NOT NULL AND NOT isnan(spread) AND term_years IS NOT NULL
