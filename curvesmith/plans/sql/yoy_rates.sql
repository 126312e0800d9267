-- Year-on-year growth of each projected inflation path, row over previous row.
WITH q AS (SELECT DISTINCT * FROM inflation_fixings WHERE fixing_date IS NOT NULL),
r AS (
  SELECT quote_id, series_id, fixing_date, index_value,
         (index_value / nullif(lag(index_value) OVER (PARTITION BY series_id ORDER BY fixing_date, load_timestamp, quote_id), 0)
          - 1e0) * 100e0 AS yoy_rate
  FROM q
)
SELECT * FROM r WHERE yoy_rate IS NOT NULL
