"""Preparation of raw quote rows: deduplication and per-row derived columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvesmith.operators.quality import RuleSet, quality_gate


def clean_quotes(df: DataFrame, key: Sequence[str] | None = None, rules: RuleSet | None = None) -> DataFrame:
    """Drop fully identical rows (NULL equals NULL, NaN equals NaN, text compared exactly).

    ``key`` may name columns that already identify a row's full content - for a quote feed
    whose replays repeat their message id with identical values, ``["quote_id"]`` gives the
    same rows while hashing one column instead of all of them. With ``rules`` the cleaned rows
    must also pass the quality gate; if they don't, an error names the first rule that fails.
    """
    clean = df.dropDuplicates(list(key)) if key else df.dropDuplicates()
    if rules:
        verdict = quality_gate(clean, rules).first()
        if not verdict["passed"]:
            raise ValueError(f"cleaned quotes failed the {rules.name} rules at {verdict['failed_rule']!r}")
    return clean


def latest_restatements(df: DataFrame, point: Sequence[str],
                        order: Sequence[str] = ("load_timestamp", "quote_id")) -> DataFrame:
    """Keep, for each quoted point (``point`` columns, NULL equal to NULL), only the latest row.

    The latest row is the one with the greatest ``order`` values (by default the latest
    load, then the highest message id), so a restatement replaces the value it corrects.
    ``max_by`` is combined map-side, so a point quoted very often never gathers its rows
    in one task.
    """
    latest = df.groupBy(*point).agg(F.max_by(F.struct(*df.columns), F.struct(*order)).alias("_r"))
    return latest.select("_r.*")


def load_delays(df: DataFrame, date_col: str, loaded_col: str = "load_timestamp") -> DataFrame:
    """Per quote date: rows, rows loaded on a later calendar day, their share and the longest delay."""
    delay = F.datediff(F.to_date(F.col(loaded_col)), F.col(date_col))
    return df.where(F.col(date_col).isNotNull()).groupBy(F.col(date_col).alias("quote_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(delay > 0).alias("late_count"),
        F.max(F.greatest(delay, F.lit(0))).alias("max_delay_days"),
    ).withColumn("late_pct", F.col("late_count") * F.lit(100.0) / F.col("row_count"))
