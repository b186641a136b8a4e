"""The keyed KPI feed: dashboard events per tick, built from the reports.

Every event is a row ``(event_id, as_of, payload)``; the payload is JSON text
built in the JVM (see :mod:`tipline.functions.payload`).  Builders take
report rows that carry their tick in an ``as_of`` column, so the same code
serves one tick or a whole replayed period.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipline.functions import calendar as cal
from tipline.functions.measures import format_measure, strict_meets
from tipline.functions.payload import (event_id, json_array, json_object, json_text, json_value,
                                       label_value_items, ordered_json_array)
from tipline.plans import hours, lines, past_state, quality, replay, throughput
from tipline.session import checkpoint_root
from tipline.sources.feed_sink import read_kpi_feed, write_kpi_feed
from tipline.sources.tables import PlantTables

FEED_COLUMNS = ("event_id", "as_of", "payload")


def _with_tick(df: DataFrame, as_of) -> DataFrame:
    return df.withColumn("as_of", F.lit(cal.as_datetime(as_of)).cast("timestamp_ntz"))


def pick_highest_kind(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows of the highest shift kind per key, NULL kind only when it is the only one."""
    highest = F.max("shift_kind").over(Window.partitionBy(*keys))
    return df.withColumn("_kind", highest) \
             .where(F.col("shift_kind").eqNullSafe(F.col("_kind"))).drop("_kind")


def _event(df: DataFrame, metric: str, key: str, payload) -> DataFrame:
    return df.select(event_id(metric, F.col(key)).alias("event_id"), "as_of",
                     payload.alias("payload"))


def throughput_events(rows: DataFrame, current: DataFrame) -> DataFrame:
    """``crateschart_<site>`` (three checkpoints) and ``crateschart_1_<site>`` (current bar)."""
    keys = ["as_of", "packhouse_code"]
    rows = pick_highest_kind(rows, keys)
    point = json_array(json_value(F.col("checkpoint")), json_value(F.col("crates")),
                       json_value(F.col("short")))
    header = json_array(json_text("Time"), json_text("Crates"), json_text("Short"))
    bars = rows.groupBy(*keys).agg(ordered_json_array(point, F.col("position")).alias("_pts"))
    bars = bars.withColumn("_pts", F.concat(F.lit("["), header, F.lit(","),
                                            F.expr("substring(_pts, 2)")))
    chart = _event(bars, "crateschart", "packhouse_code", json_object(points=F.col("_pts")))
    current = pick_highest_kind(current, keys)
    single = json_array(
        json_array(json_text("Packed"), json_text("Crates"), json_text("Short")),
        json_array(json_text("This Shift"), json_value(F.col("crates")),
                   json_value(F.col("short"))))
    bar = _event(current, "crateschart_1", "packhouse_code", json_object(points=single))
    return chart.unionByName(bar)


def quality_events(rows: DataFrame) -> DataFrame:
    """``rejectcounts_``, ``rejectmin_`` and ``rejectchart_`` events per site."""
    counts = label_value_items([
        ("Pallets Packed", json_value(F.col("pallets_packed"))),
        ("Passed", json_value(F.col("passed"))),
        ("Rejected", json_value(F.col("rejected"))),
        ("Not Inspected", json_value(F.col("not_inspected")))])
    slices = json_array(
        json_array(json_text("Inspection"), json_text("No Pallets")),
        json_array(json_text("Passed"), json_value(F.col("passed"))),
        json_array(json_text("Rejected"), json_value(F.col("rejected"))),
        json_array(json_text("Not Inspected"), json_value(F.col("not_inspected"))))
    return _event(rows, "rejectcounts", "packhouse_code", json_object(items=counts)) \
        .unionByName(_event(rows, "rejectmin", "packhouse_code",
                            json_object(value=json_value(F.col("percent_rejected"))))) \
        .unionByName(_event(rows, "rejectchart", "packhouse_code", json_object(slices=slices)))


def running_hours_events(rows: DataFrame) -> DataFrame:
    """``runningchart_<site>``: the highest kind's checkpoints and hours, in position order."""
    keys = ["as_of", "packhouse_code"]
    rows = pick_highest_kind(rows, keys)
    point = json_array(json_value(F.col("checkpoint")), json_value(F.col("hours")))
    header = json_array(json_text("Time"), json_text("Hours"))
    chart = rows.groupBy(*keys).agg(ordered_json_array(point, F.col("position")).alias("_pts"))
    chart = chart.withColumn("_pts", F.concat(F.lit("["), header, F.lit(","),
                                              F.expr("substring(_pts, 2)")))
    return _event(chart, "runningchart", "packhouse_code", json_object(points=F.col("_pts")))


# Detail items of the line board: label and the run column it shows, in order.
LINE_DETAIL_ITEMS = (
    ("Run", "production_run_code"), ("Farm", "farm_code"), ("Class", "product_class_id"),
    ("Size", "size_id"), ("TI", "track_indicator_id"), ("Batch", "batch_code"),
    ("Stage", "production_run_stage"), ("Status", "production_run_status"),
    ("Number", "production_run_number"), ("Treatment", "treatment_id"), ("Rank", "rank"))


def line_events(rows: DataFrame) -> DataFrame:
    """Gauge, counters, bins and details per line, from its open run with the highest id."""
    latest = rows.groupBy("as_of", "line_code").agg(F.max("production_run_id").alias("_id"))
    run = rows.join(latest, ["as_of", "line_code"]).where(F.col("production_run_id") == F.col("_id"))
    weight = format_measure(F.coalesce(F.col("bins_tipped_weight"),
                                       F.lit(0).cast("decimal(14,2)")), suffix=" kg")
    bins_items = label_value_items([("Count", json_value(F.col("bins_tipped"))),
                                    ("Weight", json_value(weight))])
    details = label_value_items([(label, json_value(F.col(col))) for label, col in LINE_DETAIL_ITEMS])
    parts = [
        _event(run, "line_packed", "line_code", json_object(value=json_value(F.col("percent_packed")))),
        _event(run, "line_cartons", "line_code",
               json_object(current=json_value(F.col("cartons_printed")))),
        _event(run, "line_palletizing", "line_code",
               json_object(current=json_value(F.col("pallets_completed")))),
        _event(run, "line_bins", "line_code", json_object(items=bins_items)),
        _event(run, "line_details", "line_code", json_object(items=details)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- one tick ----------------------------------------------------------------------

def default_week(as_of) -> int:
    return cal.as_datetime(as_of).isocalendar()[1]


def throughput_feed_events(tables: PlantTables, as_of, sites: Sequence[str]) -> DataFrame:
    """Both throughput events per site, from one pass over the running shifts' bins."""
    checkpoint_root(tables.spark)
    rows = _with_tick(throughput.shift_throughput(tables, as_of, sites), as_of).checkpoint()
    current = replay.current_checkpoint_at_ticks(rows.withColumnRenamed("as_of", "tick"))
    return throughput_events(rows, current.withColumnRenamed("tick", "as_of"))


def quality_feed_events(tables: PlantTables, as_of, sites: Sequence[str], week: int | None = None,
                        iso_year: int | None = None) -> DataFrame:
    week = default_week(as_of) if week is None else week
    rows = _with_tick(quality.weekly_quality(tables, week, sites, iso_year), as_of)
    return quality_events(rows)


def running_hours_feed_events(tables: PlantTables, as_of, sites: Sequence[str]) -> DataFrame:
    return running_hours_events(_with_tick(hours.running_hours(tables, as_of, sites), as_of))


def line_feed_events(tables: PlantTables, as_of,
                     line_codes: Sequence[str] | None = lines.DEFAULT_LINES) -> DataFrame:
    return line_events(_with_tick(lines.line_status(tables, line_codes), as_of))


def kpi_feed(tables: PlantTables, as_of, sites: Sequence[str],
             line_codes: Sequence[str] | None = lines.DEFAULT_LINES, week: int | None = None,
             iso_year: int | None = None) -> DataFrame:
    """Every dashboard event for one tick."""
    return throughput_feed_events(tables, as_of, sites) \
        .unionByName(quality_feed_events(tables, as_of, sites, week, iso_year)) \
        .unionByName(running_hours_feed_events(tables, as_of, sites)) \
        .unionByName(line_feed_events(tables, as_of, line_codes))


# Captioned dashboard targets: metric, direction of a pass, threshold.
TARGETS = (("crates", "above", 350.0), ("percent_rejected", "below", 3.0),
           ("running_hours", "above", 6.75))


def kpi_target_status(tables: PlantTables, as_of, sites: Sequence[str], week: int | None = None,
                      targets=TARGETS) -> DataFrame:
    """M5: whether each site meets the captioned targets (strict comparisons)."""
    week = default_week(as_of) if week is None else week
    current = pick_highest_kind(throughput.current_checkpoint(tables, as_of, sites),
                                ["packhouse_code"])
    crates = current.select("packhouse_code", F.lit("crates").alias("metric"),
                            F.lit(None).cast("string").alias("checkpoint"),
                            F.col("crates").cast("double").alias("value"))
    rejected = quality.weekly_quality(tables, week, sites).select(
        "packhouse_code", F.lit("percent_rejected").alias("metric"),
        F.lit(None).cast("string").alias("checkpoint"),
        F.col("percent_rejected").cast("double").alias("value"))
    hrs = pick_highest_kind(hours.running_hours(tables, as_of, sites), ["packhouse_code"]).select(
        "packhouse_code", F.lit("running_hours").alias("metric"), "checkpoint",
        F.col("hours").alias("value"))
    values = crates.unionByName(rejected).unionByName(hrs)
    goals = F.broadcast(tables.spark.createDataFrame(
        list(targets), "metric string, direction string, threshold double"))
    return values.join(goals, "metric").select(
        "packhouse_code", "metric", "checkpoint", "value",
        strict_meets(F.col("value"), F.col("direction"), F.col("threshold")).alias("meets"))


# ---- many ticks ----------------------------------------------------------------------

def replay_kpi_feed(tables: PlantTables, start, end, sites: Sequence[str],
                    line_codes: Sequence[str] | None = lines.DEFAULT_LINES,
                    step: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """The whole feed at every tick of a past period, for backfill.

    Throughput counts only bins tipped by each tick; running hours use the
    shifts active at each tick; quality and line events show pallets and runs
    as they stood at each tick, from their logs of states.
    """
    tp = replay.replay_throughput(tables, start, end, sites, step)
    current = replay.current_checkpoint_at_ticks(tp)
    events = throughput_events(tp.withColumnRenamed("tick", "as_of"),
                               current.withColumnRenamed("tick", "as_of"))
    hrs = replay.running_hours_at_ticks(tables, start, end, sites, step)
    events = events.unionByName(running_hours_events(hrs.withColumnRenamed("tick", "as_of")))
    rows = past_state.weekly_quality_at_ticks(tables, start, end, sites, step)
    events = events.unionByName(quality_events(rows.withColumnRenamed("tick", "as_of")))
    line_rows = past_state.line_status_at_ticks(tables, start, end, line_codes, step)
    return events.unionByName(line_events(line_rows.withColumnRenamed("tick", "as_of")))


def publish(events: DataFrame, path: str) -> DataFrame:
    """Store one tick's events in the feed table and return that tick as stored."""
    events = events.checkpoint()
    write_kpi_feed(events, path)
    return read_kpi_feed(events.sparkSession, path).join(
        events.select("as_of").distinct(), "as_of", "left_semi").select(*FEED_COLUMNS)


def publish_kpi_snapshots(tables: PlantTables, path: str, ticks, sites: Sequence[str],
                          week: int | None = None) -> DataFrame:
    """Write throughput and quality events of each tick, in order, to the feed table.

    Each tick's snapshot replaces whatever the table held for that tick, so
    a repeated tick leaves one copy.  Returns the feed table as stored.
    """
    for tick in ticks:
        events = throughput_feed_events(tables, tick, sites) \
            .unionByName(quality_feed_events(tables, tick, sites, week))
        write_kpi_feed(events, path)
    return read_kpi_feed(tables.spark, path)
