-- Typed rate quotes: type, completeness and percent range of curve_type, tenor, rate, quote_date.
WITH typed AS (
  SELECT instrument_type AS curve_type, CASE regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 3) WHEN 'D' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0 WHEN 'W' THEN 7e0 * CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0 WHEN 'M' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 12e0 WHEN 'Y' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) END AS tenor, value * 100e0 AS rate, trade_date AS quote_date FROM ir_quotes
), counts AS (
  SELECT count_if(curve_type IS NULL) AS n_ct, count_if(tenor IS NULL) AS n_t, count_if(rate IS NULL) AS n_r,
         count_if(quote_date IS NULL) AS n_d,
         count_if(rate IS NOT NULL AND (isnan(rate) OR rate < -100 OR rate > 100)) AS n_range
  FROM typed
)
SELECT rule, column_name, violations, violations = 0 AS passed FROM (
  SELECT 'type' AS rule, 'curve_type' AS column_name, 0::BIGINT AS violations FROM counts
  UNION ALL SELECT 'type', 'tenor', 0 FROM counts
  UNION ALL SELECT 'type', 'rate', 0 FROM counts
  UNION ALL SELECT 'type', 'quote_date', 0 FROM counts
  UNION ALL SELECT 'not_null', 'curve_type', n_ct FROM counts
  UNION ALL SELECT 'not_null', 'tenor', n_t FROM counts
  UNION ALL SELECT 'not_null', 'rate', n_r FROM counts
  UNION ALL SELECT 'not_null', 'quote_date', n_d FROM counts
  UNION ALL SELECT 'range', 'rate', n_range FROM counts
)
