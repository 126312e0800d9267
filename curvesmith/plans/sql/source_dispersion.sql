-- Per credit curve point and day: quotes, distinct sources and the spread of their values.
WITH q AS (SELECT DISTINCT * FROM credit_quotes),
t AS (SELECT trade_date, issuer, rating, spread, source, CASE regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 3) WHEN 'D' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0 WHEN 'W' THEN 7e0 * CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0 WHEN 'M' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 12e0 WHEN 'Y' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) END AS tenor_years FROM q)
SELECT trade_date, issuer, rating, tenor_years, count(*) AS quote_count, count(DISTINCT source) AS source_count,
       min(spread) AS min_spread, max(spread) AS max_spread, max(spread) - min(spread) AS spread_range,
       stddev_samp(spread) AS spread_stddev
FROM t WHERE spread IS NOT NULL AND NOT isnan(spread) AND tenor_years IS NOT NULL
GROUP BY trade_date, issuer, rating, tenor_years
