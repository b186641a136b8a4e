"""Throughput and running hours at every tick of a past period, in one batch.

Each shift generates its own ticks (the grid points inside its interval), so
no range join between ticks and shifts is needed.  Bins are never multiplied
by ticks or checkpoints: tip times are bucketed to a grid fine enough to keep
every comparison exact, summed per shift and bucket, and turned into a
cumulative total per shift.  Crates at a tick and checkpoint are then a
lookup of that running total at ``min(tick, cutoff)``.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipline.functions import calendar as cal
from tipline.functions.calendar import CHECKPOINTS
from tipline.operators.aggregates import RUNNING_HOUR_COLUMNS
from tipline.operators.joins import product_weights, site_kinds
from tipline.operators.relational import zero_fill
from tipline.plans.hours import checkpoints_for_kind
from tipline.sources.tables import PlantTables

EPOCH = dt.datetime(1970, 1, 1)
_US = 1_000_000


def _micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), ts)


def tick_grid(spark, start, end, step: dt.timedelta) -> DataFrame:
    """Ticks ``start, start + step, ...`` up to and including ``end``."""
    start, end = cal.as_datetime(start), cal.as_datetime(end)
    count = int((end - start) // step)
    step_s = int(step.total_seconds())
    return spark.range(0, count + 1, numPartitions=1).select(
        F.timestamp_add("SECOND", F.col("id") * step_s, F.lit(start).cast("timestamp_ntz"))
        .alias("tick"))


def shift_ticks(tables: PlantTables, start, end, step: dt.timedelta,
                sites: Sequence[str] | None = None) -> DataFrame:
    """``(shift_id, packhouse_code, shift_kind, tick)`` for every grid tick inside a shift.

    Each shift emits only its own ticks with ``sequence``, so the output is
    proportional to the shifts' running time, never shifts times ticks.
    """
    start, end = cal.as_datetime(start), cal.as_datetime(end)
    step_us = int(step.total_seconds() * _US)
    r0 = F.lit(start).cast("timestamp_ntz")
    r1 = F.lit(end).cast("timestamp_ntz")
    shifts = tables.shifts.where((F.col("start_date_time") <= r1) & (F.col("end_date_time") >= r0))
    dim = shifts.select(F.col("id").alias("shift_id"), "shift_type_id", "start_date_time",
                        "end_date_time", *RUNNING_HOUR_COLUMNS).join(site_kinds(tables),
                                                                     "shift_type_id")
    if sites is not None:
        dim = dim.where(F.col("packhouse_code").isin(list(sites)))
    first = F.ceil(F.timestamp_diff("MICROSECOND", r0, F.greatest("start_date_time", r0))
                   / F.lit(step_us)).cast("long")
    last = F.floor(F.timestamp_diff("MICROSECOND", r0, F.least("end_date_time", r1))
                   / F.lit(step_us)).cast("long")
    with_k = dim.withColumn("_k0", first).withColumn("_k1", last).where(F.col("_k0") <= F.col("_k1"))
    exploded = with_k.withColumn("_k", F.explode(F.sequence("_k0", "_k1")))
    return exploded.withColumn(
        "tick", F.timestamp_add("MICROSECOND", F.col("_k") * F.lit(step_us), r0)
    ).drop("_k0", "_k1", "_k")


def _grid_seconds(start: dt.datetime, step: dt.timedelta, schedule) -> int:
    """Largest bucket (seconds) on which every tick and cutoff lies, anchored at midnight."""
    step_s = step.total_seconds()
    if step_s != int(step_s) or start.microsecond:
        raise ValueError("ticks must fall on whole seconds")
    of_day = start.hour * 3600 + start.minute * 60 + start.second
    values = [int(step_s), of_day, 86400] + [cp.offset_minutes * 60 for cp in schedule]
    return reduce(math.gcd, values)


def replay_throughput(tables: PlantTables, start, end, sites: Sequence[str],
                      step: dt.timedelta = dt.timedelta(minutes=5), schedule=CHECKPOINTS,
                      cap_at_tick: bool = True) -> DataFrame:
    """Shift throughput at every tick, counting only bins tipped by the tick.

    For each tick ``T`` the rows equal ``shift_throughput`` at ``as_of = T``
    (listed sites, zero-fill included), except that a bin counts toward a
    checkpoint only if tipped by both the cutoff and ``T``.  With
    ``cap_at_tick=False`` the rows equal ``shift_throughput`` at each tick.
    """
    start, end = cal.as_datetime(start), cal.as_datetime(end)
    spark = tables.spark
    unit_us = _grid_seconds(start, step, schedule) * _US
    ticks = shift_ticks(tables, start, end, step, sites).select(
        "shift_id", "packhouse_code", "shift_kind", "tick")
    tick = F.col("tick")
    bdate = cal.business_date_col(tick)
    items = []
    for period in ("day", "night"):
        for i, cp in enumerate(cal.period_checkpoints(period, schedule)):
            items.append(F.struct(F.lit(period).alias("cp_period"), F.lit(i + 1).alias("position"),
                                  F.lit(cp.label).alias("checkpoint"),
                                  F.lit(cp.target).alias("target"),
                                  F.lit(cp.offset_minutes).alias("offset")))
    per_cp = ticks.select("*", F.inline(F.array(*items))) \
        .where(F.col("cp_period") == cal.period_col(tick))
    cutoff = cal.cutoff_col(bdate, F.col("offset"))
    point = F.least(cutoff, tick) if cap_at_tick else cutoff
    per_cp = per_cp.withColumn("p", _micros(point))

    # Cumulative weight of each shift at each point it is asked for.
    shift_ids = (ticks.select("shift_id").distinct())
    weighted = tables.bins.select("shift_id", "rmt_product_id", "tipped_date_time") \
        .join(shift_ids, "shift_id").join(product_weights(tables), "rmt_product_id")
    lo_us = _micros(F.lit(start - dt.timedelta(hours=28)).cast("timestamp_ntz"))
    hi = F.lit(end + dt.timedelta(hours=28)).cast("timestamp_ntz")
    bucket = F.greatest(F.ceil(_micros(F.col("tipped_date_time")) / F.lit(unit_us)).cast("long")
                        * F.lit(unit_us), lo_us)
    # Bins not tipped in time have no bucket; they count as rows of their shift only.
    buckets = weighted.groupBy("shift_id", F.when(F.col("tipped_date_time") <= hi, bucket).alias("p")).agg(
        F.sum("weight").alias("w"), F.count(F.lit(1)).alias("rows"),
        F.count("weight").alias("weighted_rows")).withColumn("asked", F.lit(False))
    points = per_cp.select("shift_id", "p").distinct().withColumn("asked", F.lit(True))
    merged = buckets.unionByName(points, allowMissingColumns=True).groupBy("shift_id", "p").agg(
        *[F.sum(c).alias(c) for c in ("w", "rows", "weighted_rows")], F.max("asked").alias("asked"))
    shift = Window.partitionBy("shift_id")
    running = shift.orderBy("p").rowsBetween(Window.unboundedPreceding, 0)
    cum = merged.select(
        "shift_id", "p", "asked",
        F.coalesce(F.sum(F.when(F.col("p").isNotNull(), F.col("w"))).over(running), F.lit(0)).alias("cum"),
        F.sum("rows").over(shift).alias("rows"), F.sum("weighted_rows").over(shift).alias("weighted_rows"))
    rows = per_cp.join(cum.where("asked AND rows > 0"), ["shift_id", "p"])
    grouped = rows.groupBy("tick", "packhouse_code", "shift_kind", "position", "checkpoint",
                           "target").agg(F.sum("cum").alias("cum"),
                                         F.sum("weighted_rows").alias("weighted_rows"))
    crates = F.when(F.col("weighted_rows") > 0, F.col("cum"))
    out = grouped.select(
        "tick", "packhouse_code", F.col("shift_kind").cast("int"),
        F.col("position").cast("int"), "checkpoint",
        F.coalesce(crates.cast("double"), F.lit(0.0)).alias("crates"),
        F.coalesce((F.col("target") - crates).cast("double"), F.lit(0.0)).alias("short"))
    # Zero rows for listed sites without data at a tick.
    grid = tick_grid(spark, start, end, step).select(
        "tick", F.explode(F.array(*[F.lit(s) for s in dict.fromkeys(sites)])).alias("packhouse_code"))
    defaults = [{"position": i + 1, "checkpoint": cp.label, "crates": 0.0, "short": 0.0}
                for i, cp in enumerate(cal.period_checkpoints("day", schedule))]
    return zero_fill(out, grid, ["tick", "packhouse_code"], defaults)


def current_checkpoint_at_ticks(throughput_rows: DataFrame, schedule=CHECKPOINTS) -> DataFrame:
    """Current-checkpoint rows per tick, site and kind from multi-tick throughput rows."""
    tick = F.col("tick")
    label = cal.clock_checkpoint_col(tick)
    day_labels = [cp.label for cp in cal.period_checkpoints("day", schedule)]
    night_labels = [cp.label for cp in cal.period_checkpoints("night", schedule)]
    in_period = F.when(cal.period_col(tick) == "day", label.isin(*day_labels)) \
        .otherwise(label.isin(*night_labels))
    keyed = throughput_rows.withColumn("_label", label).withColumn("in_period", in_period)
    return keyed.groupBy("tick", "packhouse_code", "shift_kind", "_label", "in_period").agg(
        F.max(F.when(F.col("checkpoint") == F.col("_label"), F.col("crates"))).alias("crates"),
        F.max(F.when(F.col("checkpoint") == F.col("_label"), F.col("short"))).alias("short")
    ).select("tick", "packhouse_code", "shift_kind", F.col("_label").alias("checkpoint"),
             "in_period",
             F.when(F.col("in_period"), F.coalesce("crates", F.lit(0.0))).otherwise(0.0)
             .alias("crates"),
             F.when(F.col("in_period"), F.coalesce("short", F.lit(0.0))).otherwise(0.0)
             .alias("short"))


def running_hours_at_ticks(tables: PlantTables, start, end, sites: Sequence[str],
                           step: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Running-hours rows at every tick: the shifts active at each tick, summed by site and kind."""
    ticks = shift_ticks(tables, start, end, step, sites)
    sums = ticks.groupBy("tick", "packhouse_code", "shift_kind").agg(*[
        F.coalesce(F.sum(c), F.lit(0).cast("decimal(16,2)")).alias(c)
        for c in RUNNING_HOUR_COLUMNS])
    rows = checkpoints_for_kind(sums, ["tick", "packhouse_code", "shift_kind"])
    return rows.select("tick", "packhouse_code", F.col("shift_kind").cast("int"), "position",
                       "checkpoint", "hours")
