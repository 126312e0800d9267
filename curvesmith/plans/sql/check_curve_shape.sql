-- Type, date (as of 2026-01-01), point count and tenor order of each provider curve.
WITH pts AS (
  SELECT curve_id, unnest(points).tenor AS tenor, unnest(range(1, len(points) + 1)) AS pos FROM external_curves
), ordered AS (
  SELECT curve_id, pos, tenor, lag(tenor) OVER (PARTITION BY curve_id ORDER BY pos) AS prev FROM pts
), bad AS (
  SELECT curve_id, bool_or(tenor IS NULL OR (pos > 1 AND prev IS NOT NULL AND NOT (tenor > prev))) AS broken
  FROM ordered GROUP BY curve_id
), s AS (
  SELECT c.curve_id,
         coalesce(c.curve_type IN ('rates', 'credit', 'fx', 'inflation', 'volatility'), false) AS type_ok,
         coalesce(c.curve_date <= TIMESTAMPTZ '2026-01-01 00:00:00+00', false) AS date_ok,
         coalesce(len(c.points), 0) >= 1 AS has_points,
         NOT coalesce(b.broken, false) AS tenors_ok
  FROM external_curves c LEFT JOIN bad b ON c.curve_id = b.curve_id
)
SELECT *, type_ok AND date_ok AND has_points AND tenors_ok AS passed FROM s
