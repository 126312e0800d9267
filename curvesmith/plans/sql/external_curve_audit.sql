-- One verdict per provider curve with its sorted failure codes.
WITH pts AS (
  SELECT curve_id, curve_type, unnest(points) AS pt, unnest(range(1, len(points) + 1)) AS pos FROM external_curves
), ordered AS (
  SELECT curve_id, pos, pt, lag(pt.tenor) OVER (PARTITION BY curve_id ORDER BY pos) AS prev, curve_type FROM pts
), per_curve AS (
  SELECT curve_id,
         bool_or(pt.tenor IS NULL OR (pos > 1 AND prev IS NOT NULL AND NOT (pt.tenor > prev))) AS broken,
         bool_or(pt.tenor IS NULL OR pt.tenor < 0) AS bad_tenor,
         bool_or(pt.weight IS NOT NULL AND (isnan(pt.weight) OR pt.weight < 0 OR pt.weight > 1)) AS bad_weight,
         bool_or(pt.value IS NULL OR isnan(pt.value)
                 OR (curve_type = 'rates' AND (pt.value < -10 OR pt.value > 30))
                 OR (curve_type = 'fx' AND NOT (pt.value > 0))
                 OR (curve_type = 'volatility' AND (pt.value < 0 OR pt.value > 200))) AS bad_value
  FROM ordered GROUP BY curve_id
), codes AS (
  SELECT c.curve_id, c.curve_type,
         list_sort(list_filter([
           CASE WHEN NOT coalesce(c.curve_type IN ('rates', 'credit', 'fx', 'inflation', 'volatility'), false) THEN 'type' END,
           CASE WHEN NOT coalesce(c.curve_date <= TIMESTAMPTZ '2026-01-01 00:00:00+00', false) THEN 'date' END,
           CASE WHEN coalesce(len(c.points), 0) = 0 THEN 'empty' END,
           CASE WHEN coalesce(p.broken, false) THEN 'order' END,
           CASE WHEN coalesce(p.bad_tenor, false) THEN 'tenor' END,
           CASE WHEN coalesce(p.bad_weight, false) THEN 'weight' END,
           CASE WHEN coalesce(p.bad_value, false) THEN 'value' END], lambda x: x IS NOT NULL)) AS failures
  FROM external_curves c LEFT JOIN per_curve p ON c.curve_id = p.curve_id
)
SELECT curve_id, curve_type, len(failures) = 0 AS passed, failures FROM codes
