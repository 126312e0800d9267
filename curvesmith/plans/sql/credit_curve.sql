-- Monthly spread curves per rating group at standard tenors from fitted issuer curves.
WITH RECURSIVE q AS (SELECT DISTINCT * FROM credit_quotes),
pts AS (SELECT trade_date, issuer, rating, CASE regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 3) WHEN 'D' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0 WHEN 'W' THEN 7e0 * CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 365e0 WHEN 'M' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) / 12e0 WHEN 'Y' THEN CAST(regexp_extract(upper(trim(tenor)), '^([0-9]+(\.[0-9]+)?)([DWMY])$', 1) AS DOUBLE) END AS x, spread AS y FROM q),
k0 AS (
  SELECT trade_date, issuer, rating, x, avg(y) AS y FROM pts
  WHERE x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y)
  GROUP BY ALL
),
curves AS (SELECT DISTINCT trade_date, issuer, rating, dense_rank() OVER (ORDER BY trade_date, issuer, rating) AS cid FROM k0),
kn AS (
  SELECT c.cid, k0.x, k0.y, CAST(row_number() OVER (PARTITION BY c.cid ORDER BY k0.x) - 1 AS BIGINT) AS i,
         count(*) OVER (PARTITION BY c.cid) AS n
  FROM k0 JOIN curves c ON k0.trade_date IS NOT DISTINCT FROM c.trade_date AND k0.issuer IS NOT DISTINCT FROM c.issuer AND k0.rating IS NOT DISTINCT FROM c.rating
),
seg AS (
  SELECT cid, i, n, x, y, lead(x) OVER w - x AS h, (lead(y) OVER w - y) / (lead(x) OVER w - x) AS d
  FROM kn WINDOW w AS (PARTITION BY cid ORDER BY i)
),
ends AS (
  SELECT cid, max(h) FILTER (WHERE i = 0) AS h0, max(h) FILTER (WHERE i = 1) AS h1,
         max(d) FILTER (WHERE i = 0) AS d0, max(d) FILTER (WHERE i = 1) AS d1,
         max(h) FILTER (WHERE i = n - 2) AS hl, max(h) FILTER (WHERE i = n - 3) AS hl2,
         max(d) FILTER (WHERE i = n - 2) AS dl, max(d) FILTER (WHERE i = n - 3) AS dl2
  FROM seg GROUP BY cid
),
eq AS (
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
  FROM (SELECT *, lag(h) OVER w AS hm1, lag(d) OVER w AS dm1 FROM seg WINDOW w AS (PARTITION BY cid ORDER BY i)) s
  JOIN ends e ON s.cid = e.cid
  WHERE s.n >= 3
),
fwd AS (
  SELECT cid, i, n, c / b AS cp, r / b AS dp FROM eq WHERE i = 0
  UNION ALL
  SELECT q.cid, q.i, q.n, q.c / (q.b - q.a * f.cp), (q.r - q.a * f.dp) / (q.b - q.a * f.cp)
  FROM fwd f JOIN eq q ON q.cid = f.cid AND q.i = f.i + 1
),
bwd AS (
  SELECT cid, i, dp AS s FROM fwd WHERE i = n - 1
  UNION ALL
  SELECT f.cid, f.i, f.dp - f.cp * b.s FROM bwd b JOIN fwd f ON f.cid = b.cid AND f.i = b.i - 1
),
slopes AS (
  SELECT cid, i, s FROM bwd
  UNION ALL SELECT cid, i, (SELECT d FROM seg s2 WHERE s2.cid = seg.cid AND s2.i = 0) FROM seg WHERE n = 2
),
pieces AS (
  SELECT g.cid, g.i AS j, g.x AS x0, g.y AS c0, s0.s AS c1,
         (3e0 * g.d - 2e0 * s0.s - s1.s) / g.h AS c2, (s0.s + s1.s - 2e0 * g.d) / (g.h * g.h) AS c3
  FROM seg g JOIN slopes s0 ON s0.cid = g.cid AND s0.i = g.i JOIN slopes s1 ON s1.cid = g.cid AND s1.i = g.i + 1
  WHERE g.i <= g.n - 2
),
targets AS (
  SELECT c.cid, t.t, (SELECT count(*) FROM kn z WHERE z.cid = c.cid AND z.x <= t.t) AS below,
         (SELECT max(n) FROM kn z WHERE z.cid = c.cid) AS n
  FROM curves c, (SELECT unnest([1e0, 2e0, 3e0, 5e0, 7e0, 10e0]) AS t) t
),
located AS (SELECT cid, t, n, least(greatest(below - 1, 0), n - 2) AS j FROM targets),
fitted AS (
  SELECT c.*, l.t, CASE WHEN l.n >= 2 THEN p.c0 + (l.t - p.x0) * (p.c1 + (l.t - p.x0) * (p.c2 + (l.t - p.x0) * p.c3)) END AS v
  FROM located l JOIN curves c ON c.cid = l.cid LEFT JOIN pieces p ON p.cid = l.cid AND p.j = l.j
),
g AS (
  SELECT CAST(date_trunc('month', trade_date) AS DATE) AS month,
         CASE WHEN rating IN ('AAA', 'AA+', 'AA', 'AA-') THEN 'AA+' WHEN rating IN ('A+', 'A', 'A-') THEN 'A'
              WHEN rating IN ('BBB+', 'BBB', 'BBB-') THEN 'BBB' ELSE 'Other' END AS rating_group,
         row_number() OVER (PARTITION BY date_trunc('month', trade_date),
              CASE WHEN rating IN ('AAA', 'AA+', 'AA', 'AA-') THEN 'AA+' WHEN rating IN ('A+', 'A', 'A-') THEN 'A'
                   WHEN rating IN ('BBB+', 'BBB', 'BBB-') THEN 'BBB' ELSE 'Other' END, t
              ORDER BY trade_date, issuer, rating IS NULL, rating) AS k, t, v
  FROM fitted
)
SELECT month, rating_group,
       max(v) FILTER (WHERE t = 1) AS spread_1y,
       max(v) FILTER (WHERE t = 2) AS spread_2y,
       max(v) FILTER (WHERE t = 3) AS spread_3y,
       max(v) FILTER (WHERE t = 5) AS spread_5y,
       max(v) FILTER (WHERE t = 7) AS spread_7y,
       max(v) FILTER (WHERE t = 10) AS spread_10y
FROM g WHERE k = 1 GROUP BY month, rating_group
