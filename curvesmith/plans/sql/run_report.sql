-- How each logged run of a date and class went, with its input's severity by the thresholds of its environment.
WITH runs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id) AS copy FROM job_runs)
  WHERE copy = 1 AND environment IN ('prod', 'dev')
), x AS (
  SELECT 'IR' AS asset_class, trade_date, 'value' AS col, value AS v FROM ir_quotes
  UNION ALL SELECT 'FX', trade_date, 'spot_rate', spot_rate FROM fx_quotes
  UNION ALL SELECT 'FX', trade_date, 'forward_points', forward_points FROM fx_quotes
  UNION ALL SELECT 'CREDIT', trade_date, 'spread', spread FROM credit_quotes
), s AS (
  SELECT asset_class, trade_date, col, avg(v) AS m, stddev_samp(v) AS sd FROM x WHERE NOT isnan(v) GROUP BY ALL
), g AS (
  SELECT x.asset_class, x.trade_date, x.col, 100e0 * count_if(v IS NULL) / count(*) AS missing,
         coalesce(max(CASE WHEN NOT isnan(v) AND sd <> 0 THEN abs(v - m) / sd END), 0) AS score
  FROM x LEFT JOIN s ON x.asset_class = s.asset_class AND x.trade_date = s.trade_date AND x.col = s.col GROUP BY ALL
), level AS (
  SELECT asset_class, trade_date,
         max(CASE WHEN missing > 20 OR score > 5 THEN 3 WHEN missing > 10 OR score > 4 THEN 2 WHEN missing > 5 OR score > 3 THEN 1 ELSE 0 END) AS prod,
         max(CASE WHEN missing > 20 OR score > 5 THEN 1 ELSE 0 END) AS dev
  FROM g GROUP BY ALL
)
SELECT r.environment, r.trade_date, r.asset_class, count(*) AS attempts, arg_max(status, (started_at, run_id)) AS status,
       (epoch_us(min(finished_at) FILTER (status = 'SUCCEEDED')) - epoch_us(min(started_at))) / 1e6 AS seconds_to_success,
       ['none', 'alert', 'high', 'critical'][1 + CASE r.environment WHEN 'dev' THEN any_value(dev) ELSE any_value(prod) END] AS severity
FROM runs r LEFT JOIN level l ON r.asset_class = l.asset_class AND r.trade_date = l.trade_date
GROUP BY r.environment, r.trade_date, r.asset_class
