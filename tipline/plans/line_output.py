"""What lines put through and how long they ran, from the running totals of their runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipline.functions import calendar as cal
from tipline.operators.joins import run_sites, shift_dimension
from tipline.plans.lines import is_open
from tipline.sources.tables import PlantTables

_HOUR = 3_600_000_000  # microseconds
_DAY_START = cal.BUSINESS_DAY_OFFSET_HOURS * _HOUR


def _micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), ts)


def _time(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz"))


def in_periods(spans: DataFrame, length: int, offset: int = 0) -> DataFrame:
    """Cut spans from ``start`` to ``end`` at period starts; adds each part's period start, ``period``.

    All times are microseconds.  Periods follow each other from ``offset`` on; they
    include their start.  A span without length lies in the period of its moment.
    """
    number = lambda at: F.floor((at - F.lit(offset)) / F.lit(length)).cast("long")
    last = F.greatest(number(F.col("start")), number(F.col("end") - 1))
    period = F.explode(F.sequence(number(F.col("start")), last))
    return spans.withColumn("period", period).withColumn("period", F.col("period") * length + offset) \
        .withColumns({"start": F.greatest("start", "period"), "end": F.least("end", F.col("period") + length)})


def run_growth(tables: PlantTables, totals: Mapping[str, str], length: int, offset: int = 0) -> DataFrame:
    """``production_run_id, total, period, growth`` of the readings' running totals, named by ``totals``.

    Totals can't fall, so a reading counts as the lowest value among itself and all
    later ones.  A total is 0 when the run is created, or first read if that is
    earlier, and grows evenly from reading to reading.
    """
    runs = tables.production_runs.select(F.col("id").alias("production_run_id"), "created_at")
    items = F.array(*[F.struct(F.lit(name).alias("total"), F.col(column).alias("value"))
                      for column, name in totals.items()])
    read = tables.production_run_readings.select("production_run_id", "read_at", "id", F.inline(items)) \
        .where("value IS NOT NULL").join(runs, "production_run_id")
    order = Window.partitionBy("production_run_id", "total").orderBy("read_at", "id")
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    points = read.withColumn("value", F.min("value").over(rest)).select(
        "production_run_id", "total", _micros(F.col("read_at")).alias("end"),
        (F.col("value") - F.lag("value", 1, 0).over(order)).alias("grown"),
        _micros(F.coalesce(F.lag("read_at").over(order), F.least("created_at", "read_at"))).alias("start"))
    whole = points.where("grown <> 0").withColumn("whole", F.col("end") - F.col("start"))
    part = F.when(F.col("whole") == 0, 1.0).otherwise((F.col("end") - F.col("start")) / F.col("whole"))
    return in_periods(whole, length, offset).select("production_run_id", "total", "period",
                                                    (F.col("grown") * part).alias("growth"))


def line_hourly_output(tables: PlantTables) -> DataFrame:
    """Bins, cartons and pallets that each line put through per clock hour."""
    totals = {"bins_tipped": "bins", "cartons_printed": "cartons", "pallets_completed": "pallets"}
    lines = tables.production_runs.select(F.col("id").alias("production_run_id"), "line_code")
    return run_growth(tables, totals, _HOUR).join(lines, "production_run_id") \
        .groupBy("line_code", _time(F.col("period")).alias("hour_start")).agg(
            *[F.coalesce(F.sum(F.when(F.col("total") == name, F.col("growth"))), F.lit(0.0)).alias(name)
              for name in totals.values()])


def line_running_hours(tables: PlantTables) -> DataFrame:
    """Hours that each line ran per business date, and those of them without any active run.

    A reading's state holds until the run's next reading.  Time that several runs
    of a line share counts once.
    """
    order = Window.partitionBy("production_run_id").orderBy("read_at", "id")
    lines = tables.production_runs.select(F.col("id").alias("production_run_id"), "line_code")
    held = tables.production_run_readings.withColumn("_next", F.lead("read_at").over(order)) \
        .where(is_open() & (F.col("read_at") < F.col("_next"))).select(
            "production_run_id", (F.col("production_run_status") == "active").cast("int").alias("active"),
            _micros(F.col("read_at")).alias("start"), _micros(F.col("_next")).alias("end")).join(lines, "production_run_id")
    # Within a line's date, runs open and close; between two such moments nothing changes.
    moments = in_periods(held, 24 * _HOUR, _DAY_START).select(
        "line_code", "period", "production_run_id", F.inline(F.array(
            F.struct(F.col("start").alias("at"), F.lit(1).alias("open"), F.col("active")),
            F.struct(F.col("end").alias("at"), F.lit(-1).alias("open"), (-F.col("active")).alias("active")))))
    by_time = Window.partitionBy("line_code", "period").orderBy("at")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = moments.select("line_code", "period", "production_run_id", F.sum("open").over(so_far).alias("open"),
                           F.sum("active").over(so_far).alias("active"),
                           (F.coalesce(F.lead("at").over(by_time), F.col("at")) - F.col("at")).alias("micros"))
    hours = lambda kept: F.coalesce(F.sum(F.when(kept, F.col("micros"))), F.lit(0)) / F.lit(_HOUR)
    return until.groupBy("line_code", F.to_date(_time(F.col("period"))).alias("business_date")).agg(
        hours(F.col("open") > 0).alias("running_hours"),
        hours((F.col("open") > 0) & (F.col("active") == 0)).alias("reconfiguring_hours"),
        F.count_distinct("production_run_id").alias("runs"))


def tipping_reconciliation(tables: PlantTables) -> DataFrame:
    """Bins booked to shifts against bins that the lines counted, per packhouse and business date."""
    keys = ["packhouse_code", "business_date"]
    booked = tables.bins.where("tipped_date_time IS NOT NULL").select("id", "shift_id", "tipped_date_time").distinct() \
        .join(shift_dimension(tables).select("shift_id", "packhouse_code"), "shift_id") \
        .groupBy("packhouse_code", cal.business_date_col(F.col("tipped_date_time")).alias("business_date")) \
        .agg(F.count(F.lit(1)).alias("booked"))
    counted = run_growth(tables, {"bins_tipped": "bins"}, 24 * _HOUR, _DAY_START) \
        .join(run_sites(tables), "production_run_id") \
        .groupBy("packhouse_code", F.to_date(_time(F.col("period"))).alias("business_date")) \
        .agg(F.sum("growth").alias("counted"))
    return booked.join(counted, keys, "full").select(
        *keys, F.coalesce("booked", F.lit(0)).alias("booked"), F.coalesce("counted", F.lit(0.0)).alias("counted"),
        F.try_divide(F.coalesce("counted", F.lit(0.0)), F.col("booked")).alias("ratio"))
