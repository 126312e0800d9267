-- Implied volatility surfaces in standard curve form, without smoothing.
WITH RECURSIVE q AS (SELECT DISTINCT * FROM option_quotes),
ax AS (
  SELECT trade_date, underlying,
         CASE WHEN forward_price <> 0 THEN strike_price / forward_price END AS m,
         (expiry_date - trade_date) / 365e0 AS t
  FROM q
),
iv AS (
  SELECT trade_date, underlying, t, m, CASE WHEN m > 0 AND t > 0 THEN sqrt(pow(ln(m), 2) / (2e0 * t)) END AS y
  FROM ax
),
pts AS (SELECT trade_date, underlying, t AS tte, m AS x, y FROM iv WHERE m IS NOT NULL AND t IS NOT NULL AND y IS NOT NULL),
a_k0 AS (
  SELECT trade_date, underlying, tte, x, avg(y) AS y FROM pts
  WHERE x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y)
  GROUP BY ALL
),
a_curves AS (SELECT DISTINCT trade_date, underlying, tte, dense_rank() OVER (ORDER BY trade_date, underlying, tte) AS cid FROM a_k0),
a_kn AS (
  SELECT c.cid, a_k0.x, a_k0.y, CAST(row_number() OVER (PARTITION BY c.cid ORDER BY a_k0.x) - 1 AS BIGINT) AS i,
         count(*) OVER (PARTITION BY c.cid) AS n
  FROM a_k0 JOIN a_curves c ON a_k0.trade_date IS NOT DISTINCT FROM c.trade_date AND a_k0.underlying IS NOT DISTINCT FROM c.underlying AND a_k0.tte IS NOT DISTINCT FROM c.tte
),
a_seg AS (
  SELECT cid, i, n, x, y, lead(x) OVER w - x AS h, (lead(y) OVER w - y) / (lead(x) OVER w - x) AS d
  FROM a_kn WINDOW w AS (PARTITION BY cid ORDER BY i)
),
a_ends AS (
  SELECT cid, max(h) FILTER (WHERE i = 0) AS h0, max(h) FILTER (WHERE i = 1) AS h1,
         max(d) FILTER (WHERE i = 0) AS d0, max(d) FILTER (WHERE i = 1) AS d1,
         max(h) FILTER (WHERE i = n - 2) AS hl, max(h) FILTER (WHERE i = n - 3) AS hl2,
         max(d) FILTER (WHERE i = n - 2) AS dl, max(d) FILTER (WHERE i = n - 3) AS dl2
  FROM a_seg GROUP BY cid
),
a_eq AS (
  SELECT s.cid, s.i, s.n,
         CASE WHEN s.n = 3 AND s.i = 0 THEN 0e0 WHEN s.n = 3 AND s.i = s.n - 1 THEN 1e0 WHEN s.i = 0 THEN 0e0
              WHEN s.i = s.n - 1 THEN e.hl + e.hl2 ELSE s.h END AS a,
         CASE WHEN s.n = 3 AND s.i = 0 THEN 1e0 WHEN s.n = 3 AND s.i = s.n - 1 THEN 1e0 WHEN s.i = 0 THEN e.h1
              WHEN s.i = s.n - 1 THEN e.hl2 ELSE 2e0 * (s.hm1 + s.h) END AS b,
         CASE WHEN s.n = 3 AND s.i = 0 THEN 1e0 WHEN s.n = 3 AND s.i = s.n - 1 THEN 0e0 WHEN s.i = 0 THEN e.h0 + e.h1
              WHEN s.i = s.n - 1 THEN 0e0 ELSE s.hm1 END AS c,
         CASE WHEN s.n = 3 AND s.i = 0 THEN 2e0 * e.d0 WHEN s.n = 3 AND s.i = s.n - 1 THEN 2e0 * e.dl
              WHEN s.i = 0 THEN ((3e0 * e.h0 + 2e0 * e.h1) * e.h1 * e.d0 + e.h0 * e.h0 * e.d1) / (e.h0 + e.h1)
              WHEN s.i = s.n - 1 THEN ((3e0 * e.hl + 2e0 * e.hl2) * e.hl2 * e.dl + e.hl * e.hl * e.dl2) / (e.hl + e.hl2)
              ELSE 3e0 * (s.h * s.dm1 + s.hm1 * s.d) END AS r
  FROM (SELECT *, lag(h) OVER w AS hm1, lag(d) OVER w AS dm1 FROM a_seg WINDOW w AS (PARTITION BY cid ORDER BY i)) s
  JOIN a_ends e ON s.cid = e.cid
  WHERE s.n >= 3
),
a_fwd AS (
  SELECT cid, i, n, c / b AS cp, r / b AS dp FROM a_eq WHERE i = 0
  UNION ALL
  SELECT q.cid, q.i, q.n, q.c / (q.b - q.a * f.cp), (q.r - q.a * f.dp) / (q.b - q.a * f.cp)
  FROM a_fwd f JOIN a_eq q ON q.cid = f.cid AND q.i = f.i + 1
),
a_bwd AS (
  SELECT cid, i, dp AS s FROM a_fwd WHERE i = n - 1
  UNION ALL
  SELECT f.cid, f.i, f.dp - f.cp * b.s FROM a_bwd b JOIN a_fwd f ON f.cid = b.cid AND f.i = b.i - 1
),
a_slopes AS (
  SELECT cid, i, s FROM a_bwd
  UNION ALL SELECT cid, i, (SELECT d FROM a_seg s2 WHERE s2.cid = a_seg.cid AND s2.i = 0) FROM a_seg WHERE n = 2
),
a_pieces AS (
  SELECT g.cid, g.i AS j, g.x AS x0, g.y AS c0, s0.s AS c1,
         (3e0 * g.d - 2e0 * s0.s - s1.s) / g.h AS c2, (s0.s + s1.s - 2e0 * g.d) / (g.h * g.h) AS c3
  FROM a_seg g JOIN a_slopes s0 ON s0.cid = g.cid AND s0.i = g.i JOIN a_slopes s1 ON s1.cid = g.cid AND s1.i = g.i + 1
  WHERE g.i <= g.n - 2
),
a_targets AS (
  SELECT c.cid, t.t, (SELECT count(*) FROM a_kn z WHERE z.cid = c.cid AND z.x <= t.t) AS below,
         (SELECT max(n) FROM a_kn z WHERE z.cid = c.cid) AS n
  FROM a_curves c, (SELECT unnest([CAST(0.8 AS DOUBLE), CAST(0.9 AS DOUBLE), 1.0e0, CAST(1.1 AS DOUBLE), CAST(1.2 AS DOUBLE)]) AS t) t
),
a_located AS (SELECT cid, t, n, least(greatest(below - 1, 0), n - 2) AS j FROM a_targets),
a_fitted AS (
  SELECT c.*, l.t, CASE WHEN l.n >= 2 THEN p.c0 + (l.t - p.x0) * (p.c1 + (l.t - p.x0) * (p.c2 + (l.t - p.x0) * p.c3)) END AS v
  FROM a_located l JOIN a_curves c ON c.cid = l.cid LEFT JOIN a_pieces p ON p.cid = l.cid AND p.j = l.j
),
pts2 AS (SELECT trade_date, underlying, tte AS x, v AS y, t AS mp FROM a_fitted WHERE v IS NOT NULL AND NOT isnan(v)),
b_k0 AS (
  SELECT trade_date, underlying, mp, x, avg(y) AS y FROM pts2
  WHERE x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y)
  GROUP BY ALL
),
b_curves AS (SELECT DISTINCT trade_date, underlying, mp, dense_rank() OVER (ORDER BY trade_date, underlying, mp) AS cid FROM b_k0),
b_kn AS (
  SELECT c.cid, b_k0.x, b_k0.y, CAST(row_number() OVER (PARTITION BY c.cid ORDER BY b_k0.x) - 1 AS BIGINT) AS i,
         count(*) OVER (PARTITION BY c.cid) AS n
  FROM b_k0 JOIN b_curves c ON b_k0.trade_date IS NOT DISTINCT FROM c.trade_date AND b_k0.underlying IS NOT DISTINCT FROM c.underlying AND b_k0.mp IS NOT DISTINCT FROM c.mp
),
b_seg AS (
  SELECT cid, i, n, x, y, lead(x) OVER w - x AS h, (lead(y) OVER w - y) / (lead(x) OVER w - x) AS d
  FROM b_kn WINDOW w AS (PARTITION BY cid ORDER BY i)
),
b_ends AS (
  SELECT cid, max(h) FILTER (WHERE i = 0) AS h0, max(h) FILTER (WHERE i = 1) AS h1,
         max(d) FILTER (WHERE i = 0) AS d0, max(d) FILTER (WHERE i = 1) AS d1,
         max(h) FILTER (WHERE i = n - 2) AS hl, max(h) FILTER (WHERE i = n - 3) AS hl2,
         max(d) FILTER (WHERE i = n - 2) AS dl, max(d) FILTER (WHERE i = n - 3) AS dl2
  FROM b_seg GROUP BY cid
),
b_eq AS (
  SELECT s.cid, s.i, s.n,
         CASE WHEN s.n = 3 AND s.i = 0 THEN 0e0 WHEN s.n = 3 AND s.i = s.n - 1 THEN 1e0 WHEN s.i = 0 THEN 0e0
              WHEN s.i = s.n - 1 THEN e.hl + e.hl2 ELSE s.h END AS a,
         CASE WHEN s.n = 3 AND s.i = 0 THEN 1e0 WHEN s.n = 3 AND s.i = s.n - 1 THEN 1e0 WHEN s.i = 0 THEN e.h1
              WHEN s.i = s.n - 1 THEN e.hl2 ELSE 2e0 * (s.hm1 + s.h) END AS b,
         CASE WHEN s.n = 3 AND s.i = 0 THEN 1e0 WHEN s.n = 3 AND s.i = s.n - 1 THEN 0e0 WHEN s.i = 0 THEN e.h0 + e.h1
              WHEN s.i = s.n - 1 THEN 0e0 ELSE s.hm1 END AS c,
         CASE WHEN s.n = 3 AND s.i = 0 THEN 2e0 * e.d0 WHEN s.n = 3 AND s.i = s.n - 1 THEN 2e0 * e.dl
              WHEN s.i = 0 THEN ((3e0 * e.h0 + 2e0 * e.h1) * e.h1 * e.d0 + e.h0 * e.h0 * e.d1) / (e.h0 + e.h1)
              WHEN s.i = s.n - 1 THEN ((3e0 * e.hl + 2e0 * e.hl2) * e.hl2 * e.dl + e.hl * e.hl * e.dl2) / (e.hl + e.hl2)
              ELSE 3e0 * (s.h * s.dm1 + s.hm1 * s.d) END AS r
  FROM (SELECT *, lag(h) OVER w AS hm1, lag(d) OVER w AS dm1 FROM b_seg WINDOW w AS (PARTITION BY cid ORDER BY i)) s
  JOIN b_ends e ON s.cid = e.cid
  WHERE s.n >= 3
),
b_fwd AS (
  SELECT cid, i, n, c / b AS cp, r / b AS dp FROM b_eq WHERE i = 0
  UNION ALL
  SELECT q.cid, q.i, q.n, q.c / (q.b - q.a * f.cp), (q.r - q.a * f.dp) / (q.b - q.a * f.cp)
  FROM b_fwd f JOIN b_eq q ON q.cid = f.cid AND q.i = f.i + 1
),
b_bwd AS (
  SELECT cid, i, dp AS s FROM b_fwd WHERE i = n - 1
  UNION ALL
  SELECT f.cid, f.i, f.dp - f.cp * b.s FROM b_bwd b JOIN b_fwd f ON f.cid = b.cid AND f.i = b.i - 1
),
b_slopes AS (
  SELECT cid, i, s FROM b_bwd
  UNION ALL SELECT cid, i, (SELECT d FROM b_seg s2 WHERE s2.cid = b_seg.cid AND s2.i = 0) FROM b_seg WHERE n = 2
),
b_pieces AS (
  SELECT g.cid, g.i AS j, g.x AS x0, g.y AS c0, s0.s AS c1,
         (3e0 * g.d - 2e0 * s0.s - s1.s) / g.h AS c2, (s0.s + s1.s - 2e0 * g.d) / (g.h * g.h) AS c3
  FROM b_seg g JOIN b_slopes s0 ON s0.cid = g.cid AND s0.i = g.i JOIN b_slopes s1 ON s1.cid = g.cid AND s1.i = g.i + 1
  WHERE g.i <= g.n - 2
),
b_targets AS (
  SELECT c.cid, t.t, (SELECT count(*) FROM b_kn z WHERE z.cid = c.cid AND z.x <= t.t) AS below,
         (SELECT max(n) FROM b_kn z WHERE z.cid = c.cid) AS n
  FROM b_curves c, (SELECT unnest([CAST(0.25 AS DOUBLE), CAST(0.5 AS DOUBLE), 1.0e0, 2.0e0, 3.0e0]) AS t) t
),
b_located AS (SELECT cid, t, n, least(greatest(below - 1, 0), n - 2) AS j FROM b_targets),
b_fitted AS (
  SELECT c.*, l.t, CASE WHEN l.n >= 2 THEN p.c0 + (l.t - p.x0) * (p.c1 + (l.t - p.x0) * (p.c2 + (l.t - p.x0) * p.c3)) END AS v
  FROM b_located l JOIN b_curves c ON c.cid = l.cid LEFT JOIN b_pieces p ON p.cid = l.cid AND p.j = l.j
),
surfaces AS (SELECT DISTINCT trade_date, underlying FROM a_fitted),
cells AS (SELECT s.*, mg.m AS moneyness, tg.t AS time_to_expiry FROM surfaces s,
          (SELECT unnest([0.8e0, 0.9e0, 1.0e0, 1.1e0, 1.2e0]) AS m) mg, (SELECT unnest([0.25e0, 0.5e0, 1.0e0, 2.0e0, 3.0e0]) AS t) tg)
SELECT 'volatility' AS curve_type, c.underlying AS curve_name, c.trade_date, c.time_to_expiry AS tenor,
       c.moneyness AS axis, f.v AS value, CAST(NULL AS VARCHAR) AS currency, TIMESTAMP '2026-01-01 00:00:00' AS last_updated
FROM cells c LEFT JOIN b_fitted f ON f.trade_date = c.trade_date AND f.underlying = c.underlying
  AND f.mp = c.moneyness AND f.t = c.time_to_expiry
