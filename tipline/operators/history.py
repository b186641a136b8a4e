"""Validity periods from logs of states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def state_periods(log: DataFrame, keys: Sequence[str], at: str, order: str,
                  state: Sequence[str]) -> DataFrame:
    """``keys, valid_from, valid_to, *state``: how long each state of a key held.

    Every row of ``log`` holds a key's whole state from ``at`` on.  Of several
    rows at one time only the one with the highest ``order`` counts.  Neighbouring
    equal states (NULL equals NULL) are one period.  A period includes
    ``valid_from`` and ends before ``valid_to``, which is NULL for the last one.
    All steps share one partitioning by ``keys``.
    """
    w = Window.partitionBy(*keys).orderBy(at, order)
    last_of_time = log.select(*keys, F.col(at).alias("valid_from"), order, F.struct(*state).alias("_state"),
                              F.lead(at).over(w).alias("_next")) \
        .where(F.col("_next").isNull() | (F.col("_next") != F.col("valid_from")))
    w = Window.partitionBy(*keys).orderBy("valid_from")
    starts = last_of_time.withColumn("_before", F.lag("_state").over(w)) \
        .where(~F.col("_before").eqNullSafe(F.col("_state")))
    return starts.select(*keys, "valid_from", F.lead("valid_from").over(w).alias("valid_to"), "_state.*")
