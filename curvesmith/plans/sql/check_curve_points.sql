-- Every provider curve point breaking the tenor, weight or value rule.
WITH p AS (
  SELECT curve_id, curve_type, unnest(points) AS pt, unnest(range(1, len(points) + 1)) AS pos FROM external_curves
)
SELECT curve_id, CAST(pos AS INT) AS position, rule FROM (
  SELECT curve_id, pos, 'tenor' AS rule FROM p WHERE pt.tenor IS NULL OR pt.tenor < 0
  UNION ALL
  SELECT curve_id, pos, 'weight' FROM p
  WHERE pt.weight IS NOT NULL AND (isnan(pt.weight) OR pt.weight < 0 OR pt.weight > 1)
  UNION ALL
  SELECT curve_id, pos, 'value' FROM p
  WHERE pt.value IS NULL OR isnan(pt.value)
     OR (curve_type = 'rates' AND (pt.value < -10 OR pt.value > 30))
     OR (curve_type = 'fx' AND NOT (pt.value > 0))
     OR (curve_type = 'volatility' AND (pt.value < 0 OR pt.value > 200))
)
