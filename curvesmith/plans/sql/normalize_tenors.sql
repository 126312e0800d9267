-- Every distinct tenor label of the credit, rate and FX feeds with its length in years.
WITH labels AS (
  SELECT tenor FROM credit_quotes UNION SELECT tenor FROM ir_quotes UNION SELECT tenor FROM fx_quotes
)
SELECT tenor AS label, CASE regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 3) WHEN 'D' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0 WHEN 'W' THEN 7e0 * CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0 WHEN 'M' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 12e0 WHEN 'Y' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) END AS tenor_years FROM labels WHERE tenor IS NOT NULL
