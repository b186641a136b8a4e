"""Forecast of each running shift's end-of-period crates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipline.functions import calendar as cal
from tipline.operators.joins import shift_dimension
from tipline.operators.relational import active_at
from tipline.plans.throughput import shift_anchor, shift_checkpoint_history
from tipline.sources.tables import PlantTables

# Per shift kind: the period's checkpoints in order; the last is the end of period.
PERIOD_LABELS = {0: ("10-00", "14-00", "17-00"), 1: ("21-00", "00-20", "03-00")}


def _stage_columns(history: DataFrame) -> DataFrame:
    """One row per day or night shift: crates at its first, second and end checkpoints."""
    cols = []
    for stage in range(3):
        label = F.when(F.col("shift_kind") == 0, F.lit(PERIOD_LABELS[0][stage])) \
            .otherwise(F.lit(PERIOD_LABELS[1][stage]))
        cols.append(F.max(F.when(F.col("checkpoint") == label, F.col("crates"))).alias(f"c{stage}"))
    return history.where(F.col("shift_kind").isin(0, 1)) \
        .groupBy("shift_id", "packhouse_code", "shift_kind", "business_date").agg(*cols)


def shift_end_forecast(tables: PlantTables, as_of, end_target: float = 750.0) -> DataFrame:
    """Forecast end-of-period crates of the day and night shifts running at ``as_of``.

    Checkpoints are taken on each shift's midpoint business date, so a day
    shift clocking in just before 07:00 is judged on its own day.  History:
    every finished day or night shift (ended before ``as_of``).  Per
    packhouse and kind, a least-squares ratio through the origin maps crates
    at the first or second checkpoint to crates at the end checkpoint
    (``b = sum(x y) / sum(x x)``, plain aggregates).  A running shift uses the
    latest of its checkpoints already passed at ``as_of``, where a shift that has
    tipped nothing yet counts 0; before the first
    checkpoint the historical mean end total is the forecast.  ``at_risk``
    flags a forecast below the end target.
    """
    as_of = cal.as_datetime(as_of)
    history = shift_checkpoint_history(tables)
    stages = _stage_columns(history)
    shifts = tables.shifts.select(F.col("id").alias("shift_id"), "start_date_time", "end_date_time")
    t = F.lit(as_of).cast("timestamp_ntz")
    done = stages.join(shifts.where(F.col("end_date_time") < t), "shift_id")
    model = done.groupBy("packhouse_code", "shift_kind").agg(
        F.try_divide(F.sum(F.col("c0") * F.col("c2")), F.sum(F.col("c0") * F.col("c0"))).alias("b0"),
        F.try_divide(F.sum(F.col("c1") * F.col("c2")), F.sum(F.col("c1") * F.col("c1"))).alias("b1"),
        F.avg("c2").alias("mean_end"), F.count(F.lit(1)).alias("history_shifts"))
    active = shift_dimension(tables, active_at(tables.shifts, as_of)) \
        .where(F.col("shift_kind").isin(0, 1)) \
        .withColumn("business_date", cal.business_date_col(shift_anchor())) \
        .select("shift_id", "packhouse_code", "shift_kind", "business_date")
    tipped = stages.select("shift_id", *[f"c{k}" for k in range(3)])
    running = active.join(tipped, "shift_id", "left").fillna(0.0, [f"c{k}" for k in range(3)])
    offsets = {0: [cp.offset_minutes for cp in cal.CHECKPOINTS[:3]],
               1: [cp.offset_minutes for cp in cal.CHECKPOINTS[3:]]}

    def passed(stage: int):
        cut = F.when(F.col("shift_kind") == 0,
                     cal.cutoff_col(F.col("business_date"), offsets[0][stage])) \
            .otherwise(cal.cutoff_col(F.col("business_date"), offsets[1][stage]))
        return cut <= t

    basis = F.when(passed(1), F.lit(1)).when(passed(0), F.lit(0))
    scored = running.withColumn("basis", basis).join(model, ["packhouse_code", "shift_kind"], "left")
    forecast = F.when(F.col("basis") == 1, F.col("b1") * F.col("c1")) \
        .when(F.col("basis") == 0, F.col("b0") * F.col("c0")) \
        .otherwise(F.col("mean_end"))
    label = F.when(F.col("shift_kind") == 0, F.element_at(F.array(*[F.lit(x) for x in PERIOD_LABELS[0]]), F.col("basis") + 1)) \
        .otherwise(F.element_at(F.array(*[F.lit(x) for x in PERIOD_LABELS[1]]), F.col("basis") + 1))
    return scored.select(
        "shift_id", "packhouse_code", "shift_kind", "business_date",
        label.alias("basis_checkpoint"),
        F.when(F.col("basis") == 1, F.col("c1")).when(F.col("basis") == 0, F.col("c0"))
        .alias("basis_crates"),
        forecast.alias("forecast_crates"), F.lit(end_target).alias("end_target"),
        (F.lit(end_target) - forecast).alias("forecast_short"),
        (forecast < end_target).alias("at_risk"), "history_shifts")
