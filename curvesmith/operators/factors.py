"""Principal factors of curve moves."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_SHARE = 1e-9


def curve_factors(points: DataFrame, tenors: Sequence[float], value_col: str, bounds: tuple[float, float]) -> DataFrame:
    """Eigenvectors of the covariance of each curve's day-to-day moves: ``(curve_name, factor, tenor, moves, variance, share, loading)``.

    ``points`` has ``trade_date, curve_name, tenor`` and the value. Days that lack a tenor or hold a
    value outside ``bounds`` are passed over. Spark computes the covariances; only a small matrix per
    curve is decomposed in Python. Factors run by falling variance, each with its largest loading
    positive; curves with too few moves for all factors give no rows.
    """
    n = len(tenors)
    usable = F.when(F.col(value_col).between(*bounds), F.col(value_col))
    days = points.where(F.col("tenor").isin(list(tenors))).groupBy("curve_name", "trade_date").agg(
        *[F.max(F.when(F.col("tenor") == t, usable)).alias(f"v{i}") for i, t in enumerate(tenors)]).dropna()
    w = Window.partitionBy("curve_name").orderBy("trade_date")
    moves = days.select("curve_name", *[(F.col(f"v{i}") - F.lag(f"v{i}").over(w)).alias(f"m{i}") for i in range(n)]).dropna()
    matrix = F.array(*[F.covar_samp(f"m{min(i, j)}", f"m{max(i, j)}") for i in range(n) for j in range(n)])
    spread = moves.groupBy("curve_name").agg(F.count(F.lit(1)).alias("moves"), matrix.alias("matrix")).where(F.col("moves") > n)

    def decompose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, count, flat in batch.itertuples(index=False):
                variance, vectors = np.linalg.eigh(np.array(flat, float).reshape(n, n))
                variance, vectors = variance[::-1], vectors[:, ::-1]
                total = variance.sum()
                for f in range(n):
                    if total <= 0 or variance[f] / total < MIN_SHARE:
                        continue
                    loading = vectors[:, f]
                    # Sizes equal but for rounding are a tie, which the shortest tenor wins.
                    largest = np.flatnonzero(np.abs(loading) >= np.abs(loading).max() * (1 - 1e-12))[0]
                    loading = loading * np.sign(loading[largest])
                    yield pd.DataFrame({"curve_name": name, "factor": f + 1, "tenor": list(map(float, tenors)), "moves": count,
                                        "variance": variance[f], "share": variance[f] / total, "loading": loading})

    return spread.mapInPandas(decompose, "curve_name string, factor int, tenor double, moves long, variance double, "
                                         "share double, loading double")
