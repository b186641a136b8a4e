"""Figures that join throughput with running hours and with inspection results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipline.functions import calendar as cal
from tipline.plans.bins import daily_site_crates
from tipline.plans.hours import HOUR_COLUMN_OF
from tipline.plans.quality import weekly_quality_history
from tipline.plans.throughput import shift_checkpoint_history, shift_end_rows
from tipline.sources.tables import PlantTables


def shift_productivity(tables: PlantTables) -> DataFrame:
    """Crates per running hour at each of a shift's own checkpoints, since the shift began.

    Day shifts have the day's checkpoints, night shifts the night's, other kinds
    all six.  The rate is NULL where no hours above 0 are logged.
    """
    period = F.lit(None).cast("string")
    hours = F.lit(None).cast("double")
    for cp in cal.CHECKPOINTS:
        here = F.col("checkpoint") == cp.label
        period = F.when(here, F.lit(cp.period)).otherwise(period)
        hours = F.when(here, F.col(HOUR_COLUMN_OF[cp.label]).cast("double")).otherwise(hours)
    own = F.when(F.col("shift_kind") == 0, period == "day").when(F.col("shift_kind") == 1, period == "night") \
        .otherwise(True)
    logged = tables.shifts.select(F.col("id").alias("shift_id"), *HOUR_COLUMN_OF.values())
    return shift_checkpoint_history(tables).where(own).join(logged, "shift_id").select(
        "shift_id", "packhouse_code", "shift_kind", "business_date", "checkpoint", "crates",
        hours.alias("hours"), F.when(hours > 0, F.col("crates") / hours).alias("crates_per_hour"))


def site_week_scorecard(tables: PlantTables) -> DataFrame:
    """One line per packhouse and ISO week: crates, shifts that met their target, rejections.

    Weeks with bins or counted pallets have a line; what a week lacks is NULL.
    """
    keys = ["packhouse_code", "iso_year", "iso_week"]
    week = [cal.iso_year_col(F.col("business_date")).cast("int").alias("iso_year"),
            cal.iso_week_col(F.col("business_date")).cast("int").alias("iso_week")]
    tipped = daily_site_crates(tables).groupBy("packhouse_code", *week).agg(
        F.sum("bins").alias("bins"), F.sum("crates").alias("crates"))
    ended = shift_end_rows(shift_checkpoint_history(tables)).groupBy("packhouse_code", *week).agg(
        F.count(F.lit(1)).alias("shifts_ended"), F.count(F.when(F.col("short") <= 0, 1)).alias("shifts_met"))
    inspected = weekly_quality_history(tables).select(*keys, "pallets_packed", "percent_rejected")
    return tipped.join(inspected, keys, "full").join(ended, keys, "left").select(
        *keys, "bins", "crates", "shifts_ended", "shifts_met", "pallets_packed", "percent_rejected")
