"""Independent pandas/NumPy versions of the curve jobs, one curve at a time, for comparison."""

import datetime as dt
import math
import re

import numpy as np
import pandas as pd

from tests.test_interpolate import dense_not_a_knot

NUMBER = re.compile(r"[0-9]+(\.[0-9]+)?")


def tenor_years(label):
    if label is None or (isinstance(label, float) and math.isnan(label)):
        return None
    s = label.strip(" ").upper()
    if len(s) < 2 or s[-1] not in "DWMY" or not NUMBER.fullmatch(s[:-1]):
        return None
    n, u = float(s[:-1]), s[-1]
    return {"D": n / 365.0, "W": (7.0 * n) / 365.0, "M": n / 12.0, "Y": n}[u]


def read(data_dir, table):
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def dedupe(df):
    return df.drop_duplicates().reset_index(drop=True)


def knots(df, by, x, y):
    d = df[by + [x, y]].copy()
    d = d[d[x].notna() & d[y].notna()]
    g = d.groupby(by + [x], dropna=False)[y].mean().reset_index()
    out = {}
    for key, grp in g.groupby(by, dropna=False, sort=False):
        grp = grp.sort_values(x)
        out[key if isinstance(key, tuple) else (key,)] = (grp[x].to_numpy(float), grp[y].to_numpy(float))
    return out


def savgol5(y):
    y = np.asarray(y, float)
    n = len(y)
    if n < 5:
        return y.copy()
    out = np.empty(n)
    c = np.array([-3, 12, 17, 12, -3]) / 35
    e0, e1 = np.array([31, 9, -3, -5, 3]) / 35, np.array([9, 13, 12, 6, -5]) / 35
    for p in range(n):
        if p == 0:
            out[p] = e0 @ y[:5]
        elif p == 1:
            out[p] = e1 @ y[:5]
        elif p == n - 2:
            out[p] = e1[::-1] @ y[-5:]
        elif p == n - 1:
            out[p] = e0[::-1] @ y[-5:]
        else:
            out[p] = c @ y[p - 2:p + 3]
    return out


def spline(xs, ys, grid):
    return dense_not_a_knot(xs, ys, grid)


def month(d):
    return dt.date(d.year, d.month, 1)


def rate_curve(data_dir):
    q = dedupe(read(data_dir, "ir_quotes"))
    q = q[q["currency"].notna()].copy()
    q["x"] = [None if t is None else t * 12 for t in map(tenor_years, q["tenor"])]
    q["x"] = q["x"].astype(float)
    out = {}
    for (d, cur, it), (xs, ys) in knots(q, ["trade_date", "currency", "instrument_type"], "x", "value").items():
        key = (month(d), cur, it)
        if key not in out or d < out[key][0]:
            out[key] = (d, spline(xs, ys, [1, 2, 3, 6, 12]))
    return {k: v[1] for k, v in out.items()}


def credit_fits(data_dir, grid=(1, 2, 3, 5, 7, 10)):
    q = dedupe(read(data_dir, "credit_quotes"))
    q["x"] = pd.array([tenor_years(t) for t in q["tenor"]], dtype="Float64").astype(float)
    return {k: spline(xs, ys, list(grid)) for k, (xs, ys) in knots(q, ["trade_date", "issuer", "rating"], "x", "spread").items()}


def rating_group(r):
    if r in ("AAA", "AA+", "AA", "AA-"):
        return "AA+"
    if r in ("A+", "A", "A-"):
        return "A"
    if r in ("BBB+", "BBB", "BBB-"):
        return "BBB"
    return "Other"


def credit_curve(data_dir):
    best = {}
    for (d, iss, rat), vals in credit_fits(data_dir).items():
        rat = None if isinstance(rat, float) else rat
        key = (month(d), rating_group(rat))
        order = (d, iss, rat is None, rat or "")
        if key not in best or order < best[key][0]:
            best[key] = (order, vals)
    return {k: v[1] for k, v in best.items()}


def smile_knots(data_dir):
    q = dedupe(read(data_dir, "fx_vol_quotes"))
    q = q[q["tenor_months"].notna()].copy()
    q["x"] = np.where(q["option_type"] == "PUT", -q["delta"], q["delta"])
    return knots(q, ["valuation_date", "currency_pair", "tenor_months"], "x", "volatility")


def fx_vol_smile(data_dir):
    out = {}
    for (d, pair, tm), (xs, ys) in smile_knots(data_dir).items():
        key = (month(d), pair, int(tm))
        if key not in out or d < out[key][0]:
            out[key] = (d, spline(xs, savgol5(ys), [-25, -10, 0, 10, 25]))
    return {k: v[1] for k, v in out.items()}


def inflation_curve(data_dir):
    q = dedupe(read(data_dir, "inflation_fixings"))
    q = q[q["fixing_date"].notna()].sort_values(["series_id", "fixing_date", "load_timestamp", "quote_id"])
    prev = q.groupby("series_id")["index_value"].shift(1)
    q["yoy"] = np.where(prev == 0, np.nan, (q["index_value"] / prev - 1) * 100)
    q = q[q["yoy"].notna()]
    out = {}
    for (d, it, sid), (xs, ys) in knots(q, ["valuation_date", "index_type", "series_id"], "forward_years", "yoy").items():
        key = (month(d), it)
        if key not in out or (d, sid) < out[key][0]:
            out[key] = ((d, sid), spline(xs, ys, [1, 2, 3, 5, 7, 10]))
    return {k: v[1] for k, v in out.items()}


def discount_curve(data_dir):
    q = dedupe(read(data_dir, "ir_quotes"))
    q = q[(q["instrument_type"] == "SWAP") & q["currency"].notna()].copy()
    q["x"] = pd.array([tenor_years(t) for t in q["tenor"]], dtype="Float64").astype(float)
    out = {}
    for (d, cur), (xs, ys) in knots(q, ["trade_date", "currency"], "x", "value").items():
        last = int(math.floor(xs[-1]))
        acc = 0.0
        for n in range(1, last + 1):
            r = float(np.interp(n, xs, ys))
            df_ = (1 - r * acc) / (1 + r) if 1 + r != 0 else None
            acc += df_ if df_ is not None else float("nan")
            z = -math.log(df_) / n if df_ is not None and df_ > 0 else None
            out[(d, f"{cur}_SWAP", float(n))] = (r, df_, z)
    return out


def vol_surface(data_dir):
    q = dedupe(read(data_dir, "option_quotes"))
    q = q[["trade_date", "underlying", "expiry_date", "strike_price", "forward_price", "quote_id"]].drop_duplicates()
    rows = []
    for r in q.itertuples(index=False):
        m = None if (r.forward_price == 0 or pd.isna(r.forward_price) or pd.isna(r.strike_price)) else r.strike_price / r.forward_price
        t = None if (pd.isna(r.expiry_date) or pd.isna(r.trade_date)) else (r.expiry_date - r.trade_date).days / 365.0
        iv = math.sqrt(math.log(m) ** 2 / (2 * t)) if (m is not None and t is not None and m > 0 and t > 0) else None
        if m is not None and t is not None and iv is not None:
            rows.append((r.trade_date, r.underlying, t, m, iv))
    df = pd.DataFrame(rows, columns=["trade_date", "underlying", "t", "m", "iv"])
    pass1 = {}
    for (d, u, t), (xs, ys) in knots(df, ["trade_date", "underlying", "t"], "m", "iv").items():
        pass1.setdefault((d, u), {})[t] = spline(xs, ys, [0.8, 0.9, 1.0, 1.1, 1.2])
    out = {}
    for (d, u), by_t in pass1.items():
        ts = sorted(by_t)
        for i, m in enumerate([0.8, 0.9, 1.0, 1.1, 1.2]):
            pts = [(t, by_t[t][i]) for t in ts if by_t[t][i] is not None and not math.isnan(by_t[t][i])]
            vals = spline([p[0] for p in pts], [p[1] for p in pts], [0.25, 0.5, 1, 2, 3]) if len(pts) >= 1 else [None] * 5
            for t, v in zip([0.25, 0.5, 1.0, 2.0, 3.0], vals):
                out[(d, u, m, t)] = (v,)
    return out


def fx_forward_curve(data_dir):
    q = dedupe(read(data_dir, "fx_quotes"))
    q["ty"] = pd.array([tenor_years(t) for t in q["tenor"]], dtype="Float64").astype(float)
    q = q[q["spot_rate"].notna() & q["forward_points"].notna() & q["ty"].notna()].copy()
    pip = np.where(q["currency_pair"].str.contains("JPY"), 100.0, 10000.0)
    q["fwd"] = q["spot_rate"] + q["forward_points"] / pip
    g = q.groupby(["trade_date", "currency_pair", "ty"]).agg(spot=("spot_rate", "mean"), fwd=("fwd", "mean")).reset_index()
    atm = {}
    for (d, pair, tm), (xs, ys) in smile_knots(data_dir).items():
        atm[(d, pair, int(tm))] = spline(xs, savgol5(ys), [0.0])[0]
    out = {}
    for r in g.itertuples(index=False):
        tm = int(math.floor(r.ty * 12 + 0.5))
        out[(r.trade_date, r.currency_pair, r.ty)] = (r.spot, r.fwd, atm.get((r.trade_date, r.currency_pair, tm)))
    return out


def credit_rows(data_dir):
    q = dedupe(read(data_dir, "credit_quotes"))
    q["ty"] = pd.array([tenor_years(t) for t in q["tenor"]], dtype="Float64").astype(float)
    q = q[q["spread"].notna() & q["ty"].notna()]
    curves = {}
    for r in q.itertuples(index=False):
        rating = None if isinstance(r.rating, float) else r.rating
        curves.setdefault((r.trade_date, r.issuer, rating), []).append((r.ty, r.spread, r.quote_id))
    return {k: sorted(v) for k, v in curves.items()}


def smooth(data_dir, method):
    out = {}
    for rows in credit_rows(data_dir).values():
        y = [r[1] for r in rows]
        if method == "exponential":
            s = [y[0]]
            for v in y[1:]:
                s.append(0.3 * v + 0.7 * s[-1])
        elif method == "kalman":
            x, p, s = y[0], 1.0, [y[0]]
            for v in y[1:]:
                pp = p + 0.001
                k = pp / (pp + 0.1)
                x = x + k * (v - x)
                p = (1 - k) * pp
                s.append(x)
        else:
            s = list(savgol5(y))
        for r, v in zip(rows, s):
            out[r[2]] = (v,)
    return out


def holidays(data_dir, code="TGT"):
    h = read(data_dir, "holiday_calendar")
    return set(h.loc[h["calendar_code"] == code, "holiday_date"])


def is_bday(d, hol):
    return d.weekday() < 5 and d not in hol


def shift(d, n, hol):
    if n <= 0:
        return d
    k = 0
    while n > 0:
        k += 1
        if is_bday(d + dt.timedelta(days=k), hol):
            n -= 1
    return d + dt.timedelta(days=k)


def previous(d, hol):
    k = 1
    while not is_bday(d - dt.timedelta(days=k), hol):
        k += 1
    return d - dt.timedelta(days=k)


def add_months(d, m):
    y, mo = divmod(d.month - 1 + m, 12)
    y, mo = d.year + y, mo + 1
    last = (dt.date(y + (mo == 12), mo % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, mo, min(d.day, last))


def date_schedules(data_dir):
    hol = holidays(data_dir)
    q = dedupe(read(data_dir, "ir_quotes"))
    q = q[(q["instrument_type"] == "SWAP") & q["start_date"].notna() & q["maturity_date"].notna()]
    q = q[q["start_date"] <= q["maturity_date"]][["quote_id", "start_date", "maturity_date"]].drop_duplicates()
    out = {}
    for r in q.itertuples(index=False):
        dates, k = [], 0
        while add_months(r.start_date, 12 * k) <= r.maturity_date:
            dates.append(add_months(r.start_date, 12 * k))
            k += 1
        if not dates or dates[-1] != r.maturity_date:
            dates.append(r.maturity_date)
        prev = None
        for seq, sd in enumerate(dates):
            adj = sd if is_bday(sd, hol) else shift(sd, 1, hol)
            out[(r.quote_id, seq)] = (sd, adj, None if prev is None else (adj - prev).days / 360.0)
            prev = adj
    return out
