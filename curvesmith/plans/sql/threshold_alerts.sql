-- Alerts per trade date and asset class with a production run: too few quotes or a run over 300 s.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_date, asset_class ORDER BY started_at DESC, run_id DESC) AS k
    FROM job_runs WHERE environment = 'prod'
  ) WHERE k = 1
), counts AS (
  SELECT trade_date, 'IR' AS asset_class, count(*) AS n FROM ir_quotes GROUP BY trade_date
  UNION ALL SELECT trade_date, 'FX', count(*) FROM fx_quotes GROUP BY trade_date
  UNION ALL SELECT trade_date, 'CREDIT', count(*) FROM credit_quotes GROUP BY trade_date
  UNION ALL SELECT valuation_date, 'INFLATION', count(*) FROM inflation_fixings GROUP BY valuation_date
  UNION ALL SELECT trade_date, 'VOLATILITY', count(*) FROM option_quotes GROUP BY trade_date
), j AS (
  SELECT l.trade_date, l.asset_class, l.status, CAST(coalesce(c.n, 0) AS DOUBLE) AS n,
         (epoch_us(l.finished_at) - epoch_us(l.started_at)) / 1e6 AS secs
  FROM latest l LEFT JOIN counts c ON l.trade_date = c.trade_date AND l.asset_class = c.asset_class
)
SELECT trade_date, asset_class, 'missing_market_data' AS rule, 'ERROR' AS severity, n AS metric_value FROM j WHERE n < 100
UNION ALL
SELECT trade_date, asset_class, 'processing_timeout', 'ERROR', CASE WHEN status = 'TIMEOUT' THEN NULL ELSE secs END
FROM j WHERE status = 'TIMEOUT' OR (status <> 'RUNNING' AND secs > 300)
