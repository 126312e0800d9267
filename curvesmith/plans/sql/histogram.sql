-- Credit spreads over ten equal-width bins from the minimum to the maximum.
WITH v AS (SELECT spread AS v FROM credit_quotes WHERE spread IS NOT NULL AND NOT isnan(spread)),
s AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
bins AS (
  SELECT b AS bin, lo + (b - 1) * ((hi - lo) / 10e0) AS lower,
         CASE WHEN hi = lo THEN lo ELSE lo + b * ((hi - lo) / 10e0) END AS upper, lo, hi
  FROM s, range(1, 11) r(b) WHERE lo IS NOT NULL AND (hi > lo OR b = 1)
)
SELECT CAST(bin AS INT) AS bin, lower, upper,
       (SELECT count(*) FROM v WHERE (bins.hi = bins.lo)
          OR (v.v >= bins.lower AND (v.v < bins.lo + bins.bin * ((bins.hi - bins.lo) / 10e0) OR (bins.bin = 10 AND v.v = bins.hi)))) AS count
FROM bins
