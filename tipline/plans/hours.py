"""Running hours logged by shifts at each checkpoint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipline.functions import calendar as cal
from tipline.operators.aggregates import RUNNING_HOUR_COLUMNS, hour_totals
from tipline.operators.joins import shift_dimension
from tipline.operators.relational import active_at
from tipline.sources.tables import PlantTables

# Stored running-hour column read at each checkpoint label, in schedule order.
HOUR_COLUMN_OF = dict(zip([cp.label for cp in cal.CHECKPOINTS], RUNNING_HOUR_COLUMNS))


def checkpoints_for_kind(df: DataFrame, keys: Sequence[str], kind: str = "shift_kind",
                         value: str = "hours") -> DataFrame:
    """U4: unpivot the six sums by shift kind.

    Kind 0 keeps the day checkpoints, kind 1 the night ones, and any other
    kind (NULL included) all six.  ``position`` numbers the kept rows from 1.
    """
    items = F.array(*[
        F.struct(F.lit(i + 1).alias("_idx"), F.lit(cp.label).alias("checkpoint"),
                 F.lit(cp.period).alias("_period"), F.col(col).cast("double").alias(value))
        for i, (cp, col) in enumerate(zip(cal.CHECKPOINTS, RUNNING_HOUR_COLUMNS))])
    rows = df.select(*keys, F.inline(items))
    k = F.col(kind)
    keep: Column = F.when(k == 0, F.col("_period") == "day") \
        .when(k == 1, F.col("_period") == "night").otherwise(F.lit(True))
    position = F.when(k.isin(0, 1), ((F.col("_idx") - 1) % 3) + 1).otherwise(F.col("_idx"))
    return rows.where(keep).withColumn("position", position.cast("int")) \
               .drop("_idx", "_period")


def running_hours(tables: PlantTables, as_of, sites: Sequence[str]) -> DataFrame:
    """Running hours at each checkpoint by shifts active at ``as_of``, per site and kind.

    Uses the stored readings for every kind.  Sites without active shifts
    have no rows.
    """
    as_of = cal.as_datetime(as_of)
    active = shift_dimension(tables, active_at(tables.shifts, as_of), sites)
    sums = hour_totals(active, ["packhouse_code", "shift_kind"])
    rows = checkpoints_for_kind(sums, ["packhouse_code", "shift_kind"])
    return rows.select("packhouse_code", F.col("shift_kind").cast("int"), "position",
                       "checkpoint", "hours")


def running_hours_history(tables: PlantTables) -> DataFrame:
    """Running hours per packhouse, business date (of the shift start) and kind."""
    dim = shift_dimension(tables).where(F.col("start_date_time").isNotNull()) \
        .withColumn("business_date", cal.business_date_col(F.col("start_date_time")))
    sums = hour_totals(dim, ["packhouse_code", "business_date", "shift_kind"])
    rows = checkpoints_for_kind(sums, ["packhouse_code", "business_date", "shift_kind"])
    return rows.select("packhouse_code", "business_date", F.col("shift_kind").cast("int"),
                       "position", "checkpoint", "hours")
