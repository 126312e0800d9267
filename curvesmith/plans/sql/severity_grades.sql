-- Each trade date's credit quotes graded by missing-spread share and anomaly score.
WITH g AS (
  SELECT trade_date, count_if(spread IS NULL) * 100e0 / count(*) AS missing_pct,
         avg(spread) FILTER (WHERE spread IS NOT NULL AND NOT isnan(spread)) AS m,
         stddev_samp(spread) FILTER (WHERE spread IS NOT NULL AND NOT isnan(spread)) AS sd,
         min(spread) FILTER (WHERE spread IS NOT NULL AND NOT isnan(spread)) AS lo,
         max(spread) FILTER (WHERE spread IS NOT NULL AND NOT isnan(spread)) AS hi
  FROM credit_quotes GROUP BY trade_date
), s AS (
  SELECT trade_date, missing_pct, CASE WHEN sd <> 0 THEN greatest(hi - m, m - lo) / sd END AS anomaly_score FROM g
)
SELECT trade_date, missing_pct, anomaly_score,
       CASE WHEN missing_pct > 20 OR coalesce(anomaly_score > 5, false) THEN 'critical'
            WHEN missing_pct > 10 OR coalesce(anomaly_score > 4, false) THEN 'high'
            WHEN missing_pct > 5 OR coalesce(anomaly_score > 3, false) THEN 'alert'
            ELSE 'none' END AS severity
FROM s
