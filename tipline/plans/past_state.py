"""Quality and line status as the dashboards would have shown them at past ticks.

Both read logs of states.  Nothing is multiplied by ticks but the result: a
pallet is turned into what it adds to a packhouse's counts and when it stops
doing so, and the counts at a tick are running sums of these changes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipline.functions import calendar as cal
from tipline.functions.measures import packout_percent
from tipline.operators.joins import sequence_sites
from tipline.plans import lines as line_plans
from tipline.plans.quality import FULL, qc_flags, with_percent
from tipline.sources.tables import PlantTables

MINUTE = dt.timedelta(minutes=1)
COUNTS = ("pallets_packed", "passed", "rejected", "not_inspected")


def _first_tick_from(ts: Column, start: dt.datetime, step: dt.timedelta) -> Column:
    """Number of the first tick at or after ``ts``; the tick at ``start`` is 0."""
    since = F.timestamp_diff("MICROSECOND", F.lit(start).cast("timestamp_ntz"), ts)
    return F.greatest(F.ceil(since / F.lit(step // dt.timedelta(microseconds=1))).cast("long"),
                      F.lit(0).cast("long"))


def _tick_time(number: Column, start: dt.datetime, step: dt.timedelta) -> Column:
    return F.timestamp_add("MICROSECOND", number * F.lit(step // dt.timedelta(microseconds=1)),
                           F.lit(start).cast("timestamp_ntz"))


def _tick_weeks(start: dt.datetime, end: dt.datetime, step: dt.timedelta) -> list[tuple[int, int, int, int]]:
    """``(number, ISO week, first tick, last tick)`` of each calendar week that holds ticks."""
    found, last = [], (end - start) // step
    monday = dt.datetime.combine(start.date() - dt.timedelta(days=start.weekday()), dt.time())
    while monday <= end:
        after = monday + dt.timedelta(days=7)
        lo, hi = max(0, -((start - monday) // step)), min(last, -((start - after) // step) - 1)
        if lo <= hi:
            found.append((len(found), monday.isocalendar()[1], lo, hi))
        monday = after
    return found


def weekly_quality_at_ticks(tables: PlantTables, start, end, sites: Sequence[str],
                            step: dt.timedelta = MINUTE) -> DataFrame:
    """Weekly quality per listed packhouse at ``start, start + step, ...`` up to ``end``.

    A tick shows its ISO week (of any year) as :func:`quality.weekly_quality`
    would have then: with the sequences packed by the tick, and each pallet in
    its latest state by the tick.  Later changes never alter a tick's rows.
    """
    start, end = cal.as_datetime(start), cal.as_datetime(end)
    spans = _tick_weeks(start, end, step)
    weeks = tables.spark.createDataFrame(spans, "span int, week int, lo bigint, hi bigint")
    packed, until = F.col("packed_date_time"), F.lit(end).cast("timestamp_ntz")
    keys = ["span", "pallet_key"]

    seqs = tables.pallet_sequences.where(
        (packed <= until) & cal.in_iso_weeks(packed, [week for _, week, _, _ in spans]))
    arrivals = sequence_sites(tables, seqs).join(F.broadcast(weeks), cal.iso_week_col(packed) == F.col("week")) \
        .withColumn("k", F.greatest("lo", _first_tick_from(packed, start, step))).where("k <= hi") \
        .select(*keys, "lo", "hi", "k", F.struct(
            F.col("pallet_sequence_number").isNull().alias("unnumbered"), "pallet_sequence_number", "id",
            "packhouse_code").alias("sequence"))
    states = qc_flags(tables.pallet_changes.where(F.col("changed_at") <= until)) \
        .withColumnRenamed("pallet_number", "pallet_key") \
        .join(arrivals.select(*keys, "lo", "hi").distinct(), "pallet_key") \
        .withColumn("k", F.greatest("lo", _first_tick_from(F.col("changed_at"), start, step))).where("k <= hi") \
        .select(*keys, "k", F.struct(
            "changed_at", "id", (F.col("build_status") == FULL).alias("full"), F.lit(1).alias("pallets_packed"),
            "passed", "rejected", "not_inspected").alias("state"))

    # What each pallet adds to the counts from tick k on, and what it added before.
    by_tick = Window.partitionBy(*keys).orderBy("k")
    so_far = by_tick.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = arrivals.drop("lo", "hi").unionByName(states, allowMissingColumns=True).select(
        *keys, "k", F.min("sequence").over(so_far).alias("first"), F.max("state").over(so_far).alias("now"),
        F.lead("k").over(by_tick).alias("_next")) \
        .where(F.col("_next").isNull() | (F.col("_next") != F.col("k")))
    adds = F.when(F.col("now.full") & F.col("first").isNotNull(),
                  F.struct("first.packhouse_code", *[f"now.{c}" for c in COUNTS]))
    changes = known.select("span", "pallet_key", "k", adds.alias("adds")) \
        .withColumn("added", F.lag("adds").over(by_tick)) \
        .where(~F.col("adds").eqNullSafe(F.col("added"))) \
        .select("span", "k", F.inline(F.array(F.struct(F.lit(1).alias("sign"), F.col("adds").alias("of")),
                                              F.struct(F.lit(-1).alias("sign"), F.col("added").alias("of"))))) \
        .where(F.col("of.packhouse_code").isin(list(sites))) \
        .groupBy("span", "k", "of.packhouse_code") \
        .agg(*[F.sum(F.col("sign") * F.col(f"of.{c}")).alias(c) for c in COUNTS])

    listed = F.array(*[F.lit(s) for s in dict.fromkeys(sites)])
    grid = weeks.select("span", F.explode(F.sequence("lo", "hi")).alias("k")) \
        .select("span", "k", F.explode(listed).alias("packhouse_code"))
    running = Window.partitionBy("span", "packhouse_code").orderBy("k")
    counts = grid.join(changes, ["span", "k", "packhouse_code"], "left").select(
        _tick_time(F.col("k"), start, step).alias("tick"), "packhouse_code",
        *[F.coalesce(F.sum(c).over(running), F.lit(0)).cast("long").alias(c) for c in COUNTS])
    return with_percent(counts).withColumn(
        "percent_rejected", F.when(F.col("pallets_packed") == 0, 0).otherwise(F.col("percent_rejected")))


def line_status_at_ticks(tables: PlantTables, start, end,
                         lines: Sequence[str] | None = line_plans.DEFAULT_LINES,
                         step: dt.timedelta = MINUTE) -> DataFrame:
    """Open runs on the listed lines (all for ``None``) at ``start, start + step, ...`` up to ``end``.

    Status, stage and statistics are those of the run's latest reading by the
    tick.  ``shown`` marks the run that the line's dashboard displays: the open
    one with the highest id.  Each reading holds for the ticks before the next,
    so only rows of the result are multiplied by ticks.
    """
    start, end = cal.as_datetime(start), cal.as_datetime(end)
    runs = tables.production_runs.drop("production_run_status", "production_run_stage") \
        .withColumnRenamed("id", "production_run_id")
    if lines is not None:
        runs = runs.where(F.col("line_code").isin(list(lines)))
    by_time = Window.partitionBy("production_run_id").orderBy("read_at", "id")
    after_last = F.lit((end - start) // step + 1).cast("long")
    held = tables.production_run_readings.where(F.col("read_at") <= F.lit(end).cast("timestamp_ntz")) \
        .join(runs.select("production_run_id"), "production_run_id", "left_semi") \
        .withColumn("k", _first_tick_from(F.col("read_at"), start, step)) \
        .withColumn("_next", F.coalesce(F.lead("k").over(by_time), after_last)) \
        .where((F.col("k") < F.col("_next")) & line_plans.is_open()).drop("id")
    shown = F.max("production_run_id").over(Window.partitionBy("tick", "line_code"))
    return held.join(runs, "production_run_id") \
        .withColumn("tick", F.explode(F.sequence("k", F.col("_next") - 1))) \
        .withColumn("tick", _tick_time(F.col("tick"), start, step)) \
        .withColumn("percent_packed", packout_percent(F.col("cartons_weight"), F.col("bins_tipped_weight"))) \
        .withColumn("shown", F.col("production_run_id") == shown) \
        .select("tick", *line_plans.LINE_STATUS_COLUMNS, "shown")


def replay_line_status(tables: PlantTables, start, end,
                       lines: Sequence[str] | None = line_plans.DEFAULT_LINES,
                       step: dt.timedelta = MINUTE) -> DataFrame:
    """The figures of :func:`line_status_at_ticks`, without what describes the run."""
    return line_status_at_ticks(tables, start, end, lines, step).select(
        "tick", "production_run_id", "line_code", "production_run_status", "production_run_stage",
        "bins_tipped", "bins_tipped_weight", "cartons_printed", "cartons_weight", "pallets_completed",
        "percent_packed", "shown")
