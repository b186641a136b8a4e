"""Shift throughput: weighted bins tipped against checkpoint targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipline.functions import calendar as cal
from tipline.functions.calendar import CHECKPOINTS
from tipline.operators.aggregates import checkpoint_totals
from tipline.operators.joins import shift_dimension, weighted_bins
from tipline.operators.relational import active_at, zero_fill
from tipline.sources.tables import PlantTables

THROUGHPUT_KEYS = ("packhouse_code", "shift_kind")


def _sites_frame(tables: PlantTables, sites: Sequence[str]) -> DataFrame:
    unique = list(dict.fromkeys(sites))
    return tables.spark.createDataFrame([(s,) for s in unique], "packhouse_code string")


def active_shifts(tables: PlantTables, as_of) -> DataFrame:
    """Shifts running at ``as_of`` (both ends inclusive) with packhouse and kind."""
    as_of = cal.as_datetime(as_of)
    shifts = active_at(tables.shifts, as_of)
    return shift_dimension(tables, shifts).select(
        "shift_id", "packhouse_code", "shift_kind", "start_date_time", "end_date_time")


def concurrent_shift_kinds(tables: PlantTables, as_of) -> DataFrame:
    """Packhouses with shifts of two or more kinds (NULL is a kind) active at ``as_of``."""
    active = active_shifts(tables, as_of)
    return active.groupBy("packhouse_code").agg(
        (F.count_distinct("shift_kind") + F.max(F.col("shift_kind").isNull().cast("int")))
        .cast("long").alias("kinds"),
        F.max("shift_kind").alias("shown_kind")).where(F.col("kinds") >= 2)


def running_bins(tables: PlantTables, as_of, sites: Sequence[str]) -> DataFrame:
    """Weighted bins of the listed packhouses' shifts that run at ``as_of``.

    Few shifts run at one time, so their ids become a filter that the bins
    scan itself applies.
    """
    shifts = shift_dimension(tables, active_at(tables.shifts, as_of), sites).select(
        "shift_id", "packhouse_code", "shift_kind")
    ids = [row["shift_id"] for row in shifts.select("shift_id").distinct().collect()]
    return weighted_bins(tables, shifts, tables.bins.where(F.col("shift_id").isin(ids)))


def _period_totals(tables: PlantTables, as_of, sites, schedule, counted_until=None):
    """Wide totals per site and kind at the current period's checkpoints."""
    period = cal.period_of(as_of)
    bdate = cal.business_date_of(as_of)
    cps = cal.period_checkpoints(period, schedule)
    bins = running_bins(tables, as_of, sites)
    cutoffs = []
    for i, cp in enumerate(cps):
        cut = cal.cutoff_of(bdate, cp)
        if counted_until is not None:
            cut = min(cut, cal.as_datetime(counted_until))
        cutoffs.append((f"crates_{i + 1}", F.lit(cut).cast("timestamp_ntz")))
    totals = checkpoint_totals(bins, THROUGHPUT_KEYS, "tipped_date_time", "weight", cutoffs)
    return totals, cps


def shift_throughput(tables: PlantTables, as_of, sites: Sequence[str],
                     schedule=CHECKPOINTS, counted_until=None) -> DataFrame:
    """Crates tipped by each checkpoint of the current period, and the shortfall.

    Per listed packhouse and shift kind active at ``as_of``: three rows, one
    per checkpoint of the period ``as_of`` falls in.  Crates count every bin
    tipped by the cutoff, even after ``as_of``; ``short = target - crates``
    and a NULL in either becomes 0.  A listed site without rows gets the three
    day rows with kind NULL and zeros.  ``counted_until`` additionally caps
    the tip time (used by replay).

    The site list is applied to the active shifts before the bins join, which
    is equivalent because the site is a grouping key, and leaves the handful
    of shifts running now.
    """
    as_of = cal.as_datetime(as_of)
    totals, cps = _period_totals(tables, as_of, sites, schedule, counted_until)
    items = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(cp.label).alias("checkpoint"),
                 F.col(f"crates_{i + 1}").alias("crates"),
                 (F.lit(cp.target) - F.col(f"crates_{i + 1}")).alias("short"))
        for i, cp in enumerate(cps)])
    rows = totals.select(*THROUGHPUT_KEYS, F.inline(items)).select(
        "packhouse_code", F.col("shift_kind").cast("int"), F.col("position").cast("int"),
        "checkpoint",
        F.coalesce(F.col("crates").cast("double"), F.lit(0.0)).alias("crates"),
        F.coalesce(F.col("short").cast("double"), F.lit(0.0)).alias("short"))
    day = cal.period_checkpoints("day", schedule)
    defaults = [{"shift_kind": None, "position": i + 1, "checkpoint": cp.label,
                 "crates": 0.0, "short": 0.0} for i, cp in enumerate(day)]
    return zero_fill(rows, _sites_frame(tables, sites), "packhouse_code", defaults)


def current_checkpoint(tables: PlantTables, as_of, sites: Sequence[str],
                       schedule=CHECKPOINTS) -> DataFrame:
    """Crates and shortfall at the checkpoint the clock shows at ``as_of``.

    ``in_period`` says whether that checkpoint belongs to the current period;
    when it does not (05:01-06:59 and 17:01-17:59) the values are 0 and 0.
    """
    as_of = cal.as_datetime(as_of)
    label = cal.clock_checkpoint_of(as_of)
    totals, cps = _period_totals(tables, as_of, sites, schedule)
    labels = [cp.label for cp in cps]
    in_period = label in labels
    if in_period:
        i = labels.index(label)
        crates = F.col(f"crates_{i + 1}")
        short = F.lit(cps[i].target) - crates
    else:
        crates = F.lit(None)
        short = F.lit(None)
    rows = totals.select(
        "packhouse_code", F.col("shift_kind").cast("int"), F.lit(label).alias("checkpoint"),
        F.lit(in_period).alias("in_period"),
        F.coalesce(crates.cast("double"), F.lit(0.0)).alias("crates"),
        F.coalesce(short.cast("double"), F.lit(0.0)).alias("short"))
    defaults = [{"shift_kind": None, "checkpoint": label, "in_period": in_period,
                 "crates": 0.0, "short": 0.0}]
    return zero_fill(rows, _sites_frame(tables, sites), "packhouse_code", defaults)


def missing_sites(tables: PlantTables, as_of, sites: Sequence[str]) -> DataFrame:
    """Listed codes with no bins row joined to a shift active at ``as_of``."""
    as_of = cal.as_datetime(as_of)
    present = running_bins(tables, as_of, sites).select("packhouse_code").distinct()
    return _sites_frame(tables, sites).join(present, "packhouse_code", "left_anti")


# ---- history -------------------------------------------------------------------

def shift_anchor(anchor: str = "midpoint"):
    """The instant whose business date a shift's checkpoints belong to.

    ``midpoint`` uses the middle of the shift (four hours after the start while
    it is open), which keeps a day shift that clocks in a few minutes before
    07:00 on its own day.  ``start`` uses the start time, which is known as
    soon as the shift begins and never moves.
    """
    start = F.col("start_date_time")
    if anchor == "start":
        return start
    length = F.coalesce(F.timestamp_diff("MICROSECOND", start, F.col("end_date_time")),
                        F.lit(8 * 3600 * 1_000_000))
    return F.timestamp_add("MICROSECOND", F.floor(length / 2).cast("long"), start)


def shift_checkpoint_history(tables: PlantTables, schedule=CHECKPOINTS,
                             anchor: str = "midpoint") -> DataFrame:
    """Every shift's cumulative crates and shortfall at all six of its checkpoints.

    Cutoffs come from the shift's own business date, that of its midpoint by
    default (see :func:`shift_anchor`).
    One pass over bins: the totals are summed per shift with all six cutoff
    predicates at once, then unpivoted.  The grouping is on the shift, and
    partial aggregation absorbs shifts that tip far more than others.
    """
    dim = shift_dimension(tables).where(F.col("start_date_time").isNotNull()) \
        .withColumn("business_date", cal.business_date_col(shift_anchor(anchor))) \
        .select("shift_id", "packhouse_code", "shift_kind", "business_date")
    bins = weighted_bins(tables, dim)
    cutoffs = [(f"crates_{i + 1}", cal.cutoff_col(F.col("business_date"), cp.offset_minutes))
               for i, cp in enumerate(schedule)]
    totals = checkpoint_totals(bins, ("shift_id", "packhouse_code", "shift_kind",
                                      "business_date"),
                               "tipped_date_time", "weight", cutoffs)
    items = F.array(*[
        F.struct(F.lit(cp.label).alias("checkpoint"), F.col(f"crates_{i + 1}").alias("crates"),
                 (F.lit(cp.target) - F.col(f"crates_{i + 1}")).alias("short"))
        for i, cp in enumerate(schedule)])
    return totals.select("shift_id", "packhouse_code", "shift_kind", "business_date",
                         F.inline(items)).select(
        "shift_id", "packhouse_code", F.col("shift_kind").cast("int"), "business_date",
        "checkpoint",
        F.coalesce(F.col("crates").cast("double"), F.lit(0.0)).alias("crates"),
        F.coalesce(F.col("short").cast("double"), F.lit(0.0)).alias("short"))


def shift_end_rows(history: DataFrame) -> DataFrame:
    """End-of-period rows: 17-00 of day (kind 0) shifts, 03-00 of night (kind 1) shifts."""
    return history.where(((F.col("shift_kind") == 0) & (F.col("checkpoint") == "17-00"))
                         | ((F.col("shift_kind") == 1) & (F.col("checkpoint") == "03-00")))


def worst_shifts_per_site(tables: PlantTables, top: int = 5) -> DataFrame:
    """The ``top`` shifts per packhouse furthest short of the end-of-period target.

    ``row_number <= top`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most ``top`` rows per packhouse.
    """
    ends = shift_end_rows(shift_checkpoint_history(tables))
    w = Window.partitionBy("packhouse_code").orderBy(F.desc("short"), F.asc("shift_id"))
    return ends.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top) \
        .select("packhouse_code", F.col("rank").cast("int"), "shift_id", "business_date",
                "shift_kind", "crates", "short")


def shift_target_attainment(tables: PlantTables) -> DataFrame:
    """Share of day and night shifts per packhouse and month that met the end target."""
    ends = shift_end_rows(shift_checkpoint_history(tables))
    return ends.withColumn("month", F.trunc("business_date", "month")) \
        .groupBy("packhouse_code", "month", "shift_kind").agg(
            F.count(F.lit(1)).alias("shifts"),
            F.count(F.when(F.col("short") <= 0, 1)).alias("met")) \
        .withColumn("share", F.col("met") / F.col("shifts")) \
        .select("packhouse_code", "month", "shift_kind", "shifts", "met", "share")


def approx_shift_total_quantiles(tables: PlantTables, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of end-of-period crates per site and kind.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    work is a partial aggregate; with ``accuracy`` 10,000 the rank error is
    at most n/10,000.  ``n`` is exact.
    """
    ends = shift_end_rows(shift_checkpoint_history(tables))
    qs = F.percentile_approx("crates", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = ends.groupBy("packhouse_code", "shift_kind").agg(
        F.count(F.lit(1)).alias("n"), qs.alias("q"))
    return out.select("packhouse_code", "shift_kind", "n",
                      *[F.col("q")[i].alias(name) for i, name in
                        enumerate(("p25", "p50", "p75", "p90"))])


def tip_windows_20min(tables: PlantTables, minutes: int = 20) -> DataFrame:
    """Weighted bins per shift in right-closed windows ``(E - 20 min, E]``.

    ``E`` is a multiple of the window from midnight, so running sums of the
    windows reproduce any checkpoint total on a window boundary.  The window
    end is computed arithmetically (ceil of the time to the window grid).
    """
    dim = shift_dimension(tables).select("shift_id", "packhouse_code", "shift_kind")
    bins = weighted_bins(tables, dim).where(F.col("tipped_date_time").isNotNull())
    return bins.withColumn("window_end", window_end_col(F.col("tipped_date_time"), minutes)) \
        .groupBy("shift_id", "packhouse_code", "window_end").agg(
            F.count(F.lit(1)).alias("bins"),
            F.coalesce(F.sum("weight"), F.lit(0)).cast("double").alias("crates"))


def window_end_col(ts, minutes: int):
    """End of the right-closed ``minutes`` window holding ``ts`` on the midnight grid."""
    step_us = minutes * 60 * 1_000_000
    day = F.to_date(ts).cast("timestamp_ntz")
    since = F.timestamp_diff("MICROSECOND", day, ts)
    ends_after = F.ceil(since / F.lit(step_us)).cast("long") * F.lit(minutes * 60)
    return F.timestamp_add("SECOND", ends_after, day)


def overlapping_shifts(tables: PlantTables) -> DataFrame:
    """Pairs of shifts at one packhouse whose closed intervals share an instant.

    Each shift is listed under every calendar day it spans, and candidate
    pairs come from an equi-join on (packhouse, day), so only shifts that
    share a day are ever compared, never all pairs of a packhouse.  A pair is
    kept in one bucket only: the day of the later start, which both shifts
    span whenever they overlap.
    """
    dim = shift_dimension(tables).where(F.col("start_date_time").isNotNull()
                                        & F.col("end_date_time").isNotNull())
    days = dim.select("shift_id", "packhouse_code", "shift_kind", "start_date_time",
                      "end_date_time",
                      F.explode(F.sequence(F.to_date("start_date_time"),
                                           F.to_date("end_date_time"))).alias("day"))
    a = days.select(*[F.col(c).alias(f"{c}_a") for c in days.columns])
    b = days.select(*[F.col(c).alias(f"{c}_b") for c in days.columns])
    pairs = a.join(b, (F.col("packhouse_code_a") == F.col("packhouse_code_b"))
                   & (F.col("day_a") == F.col("day_b"))
                   & (F.col("shift_id_a") < F.col("shift_id_b")))
    later_start = F.greatest("start_date_time_a", "start_date_time_b")
    earlier_end = F.least("end_date_time_a", "end_date_time_b")
    overlap = (F.col("start_date_time_a") <= F.col("end_date_time_b")) \
        & (F.col("start_date_time_b") <= F.col("end_date_time_a"))
    return pairs.where(overlap & (F.col("day_a") == F.to_date(later_start))).select(
        F.col("packhouse_code_a").alias("packhouse_code"), F.col("shift_id_a").alias("shift_a"),
        F.col("shift_id_b").alias("shift_b"), F.col("shift_kind_a").cast("int").alias("kind_a"),
        F.col("shift_kind_b").cast("int").alias("kind_b"),
        F.timestamp_diff("MINUTE", later_start, earlier_end).cast("long").alias("overlap_minutes"))
