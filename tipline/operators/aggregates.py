"""Aggregates: checkpoint totals, outcome counts, running-hour sums.

All are single-pass ``groupBy`` aggregates with map-side partial
aggregation, so a hot key is reduced in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUNNING_HOUR_COLUMNS = ("running_hours_at_10", "running_hours_at_14", "running_hours_at_17",
                        "running_hours_at_21", "running_hours_at_0020", "running_hours_at_03")


def checkpoint_totals(df: DataFrame, keys: Sequence[str], ts: str, weight: str,
                      cutoffs: Sequence[tuple[str, Column]]) -> DataFrame:
    """A1: weighted cumulative total at each cutoff, all cutoffs in one pass.

    ``sum(weight * (ts <= cutoff ? 1 : 0))``: a NULL tip time adds 0, a NULL
    weight adds nothing, and a group whose weights are all NULL sums to NULL.
    Counts are not bounded below or capped at any clock time.
    """
    aggs = [F.sum(F.col(weight) * F.when(F.col(ts) <= cut, F.lit(1)).otherwise(F.lit(0)))
            .alias(name) for name, cut in cutoffs]
    return df.groupBy(*keys).agg(*aggs)


def outcome_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A3: packed, passed, rejected and not-inspected counts per key."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pallets_packed"),
        F.sum("passed").cast("long").alias("passed"),
        F.sum("rejected").cast("long").alias("rejected"),
        F.sum("not_inspected").cast("long").alias("not_inspected"))


def hour_totals(shifts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A5: sum each stored running-hour column per key; a sum of only NULLs is 0."""
    return shifts.groupBy(*keys).agg(*[
        F.coalesce(F.sum(c), F.lit(0).cast("decimal(16,2)")).alias(c)
        for c in RUNNING_HOUR_COLUMNS])
