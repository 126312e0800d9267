-- Late quotes, corrections and distance from the other contributors, per contributor and asset class.
WITH q AS (
  SELECT *, CASE regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 3) WHEN 'D' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0
              WHEN 'W' THEN 7e0 * CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0
              WHEN 'M' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 12e0 WHEN 'Y' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) END AS ty
  FROM (
    SELECT DISTINCT 'IR' AS c, trade_date, [currency, instrument_type] AS names, tenor, value AS v, source, quote_id, load_timestamp FROM ir_quotes
    UNION ALL SELECT DISTINCT 'FX', trade_date, [currency_pair], tenor, forward_points, source, quote_id, load_timestamp FROM fx_quotes
    UNION ALL SELECT DISTINCT 'CREDIT', trade_date, [issuer, rating], tenor, spread, source, quote_id, load_timestamp FROM credit_quotes
  )
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY c, trade_date, names, ty, source ORDER BY load_timestamp DESC, quote_id DESC) AS from_last
  FROM q WHERE ty IS NOT NULL
), said AS (
  SELECT c, trade_date, names, ty, source, arg_max(v, (load_timestamp, quote_id)) AS v
  FROM placed WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL
), apart AS (
  SELECT a.c, a.source, a.v - median(b.v) AS d
  FROM said a JOIN said b ON a.c = b.c AND a.trade_date = b.trade_date AND a.names = b.names AND a.ty = b.ty
       AND a.source IS DISTINCT FROM b.source
  GROUP BY a.c, a.source, a.trade_date, a.names, a.ty, a.v
), totals AS (
  SELECT c, source, count(*) AS quotes, count_if(CAST(load_timestamp AT TIME ZONE 'UTC' AS DATE) > trade_date) AS late FROM q GROUP BY ALL
)
SELECT t.c AS asset_class, t.source, t.quotes, t.late AS late_quotes, coalesce(p.n, 0) AS corrected_quotes,
       coalesce(a.n, 0) AS compared_points, a.bias, a.distance
FROM totals t
LEFT JOIN (SELECT c, source, count_if(from_last > 1) AS n FROM placed GROUP BY ALL) p ON t.c = p.c AND t.source IS NOT DISTINCT FROM p.source
LEFT JOIN (SELECT c, source, count(*) AS n, median(d) AS bias, median(abs(d)) AS distance FROM apart GROUP BY ALL) a
  ON t.c = a.c AND t.source IS NOT DISTINCT FROM a.source
