"""Joins of monthly wide curves on their month column."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_curves(inputs: Sequence[tuple[str, DataFrame]], key: str = "month") -> DataFrame:
    """Full outer join of every (prefix, table) on ``key``, sorted by it.

    Non-key columns get their table's prefix (``rates_rate_1m``). For each key value the
    result holds every combination of one row from each table that has it, and a table
    lacking it contributes one all-NULL row. The inputs are monthly summaries, so the
    product per month is bounded by the number of curve keys, not by the quote volume.
    An empty list, or a table without the key, raises.
    """
    if not inputs:
        raise ValueError("combine_curves needs at least one table")
    for prefix, df in inputs:
        if key not in df.columns:
            raise ValueError(f"table {prefix!r} has no column {key!r}")
    return _on_key([df.select(key, *(F.col(c).alias(f"{prefix}_{c}") for c in df.columns if c != key)) for prefix, df in inputs], key)


def _on_key(tables: Sequence[DataFrame], key: str) -> DataFrame:
    """All tables, whose other columns have names of their own, full-outer-joined on ``key`` and sorted by it."""
    return reduce(lambda left, right: left.join(right, key, "full"), tables).orderBy(key)


def merge_curve_values(tables: Sequence[DataFrame], value_cols: Sequence[str], key: str = "month") -> DataFrame | None:
    """One row per match on ``key`` of the first table's rows with the other tables' values alone.

    ``value_cols`` names the values; a table may have only some of them. A name that is taken
    already gets the number of its table, from 2: ``spread_1y`` of a third table is
    ``spread_1y_3`` if an earlier one has it. Keys that only some tables have, and repeated
    rows, are kept. Without tables there is no result (None).
    """
    taken = set(tables[0].columns) if tables else set()
    picked = list(tables[:1])
    for number, table in enumerate(tables[1:], 2):
        names = {c: c if c not in taken else f"{c}_{number}" for c in table.columns if c in value_cols}
        taken.update(names.values())
        picked.append(table.select(key, *(F.col(c).alias(name) for c, name in names.items())))
    return _on_key(picked, key) if picked else None
