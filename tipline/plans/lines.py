"""Production lines: open runs, pack-out percentages and line summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipline.functions.measures import clamp_measure, packout_percent
from tipline.operators.joins import run_details
from tipline.sources.tables import PlantTables

DEFAULT_LINES = ("41", "42")
# Run states and stages during which a run is on the line.
OPEN_STATUSES = ("active", "reconfiguring")
OPEN_STAGES = ("bintipping_only", "bintipping_plus", "carton_labeling_plus")

LINE_STATUS_COLUMNS = (
    "production_run_id", "line_code", "production_run_status", "production_run_stage",
    "production_run_number", "production_run_code", "farm_code", "batch_code",
    "product_class_id", "treatment_id", "track_indicator_id", "size_id", "rank",
    "bins_tipped", "bins_tipped_weight", "cartons_printed", "cartons_weight",
    "pallets_completed", "percent_packed")


def is_open() -> Column:
    """Whether a run's status and stage say that it is on the line."""
    return F.col("production_run_status").isin(*OPEN_STATUSES) \
        & F.col("production_run_stage").isin(*OPEN_STAGES)


def open_runs(runs: DataFrame, lines: Sequence[str] | None = DEFAULT_LINES) -> DataFrame:
    """runs with an id, on a listed line (every line for ``None``), open and tipping."""
    cond = F.col("id").isNotNull() & is_open()
    if lines is not None:
        cond = cond & F.col("line_code").isin(list(lines))
    return runs.where(cond)


def line_status(tables: PlantTables, lines: Sequence[str] | None = DEFAULT_LINES) -> DataFrame:
    """P5: open runs on the listed lines with their statistics and pack-out percentage."""
    runs = open_runs(tables.production_runs, lines)
    detail = run_details(tables, runs)
    return detail.withColumn(
        "percent_packed", packout_percent(F.col("cartons_weight"), F.col("bins_tipped_weight"))
    ).select(*LINE_STATUS_COLUMNS)


def run_packout(tables: PlantTables) -> DataFrame:
    """Pack-out percentage of every run, whatever its status or line."""
    detail = run_details(tables)
    return detail.select(
        "production_run_id", "line_code",
        packout_percent(F.col("cartons_weight"), F.col("bins_tipped_weight"))
        .alias("percent_packed"))


def packout_gauge(tables: PlantTables, lines: Sequence[str] | None = DEFAULT_LINES) -> DataFrame:
    """Pack-out of each open run bounded to 0-100, as the dial shows it."""
    status = line_status(tables, lines)
    return status.select("production_run_id", "line_code", "percent_packed",
                         clamp_measure(F.col("percent_packed"), 0, 100).cast("int")
                         .alias("gauge"))


def _weighted_runs(tables: PlantTables) -> DataFrame:
    stats = tables.production_run_stats.select(
        "production_run_id", "bins_tipped_weight", "cartons_weight")
    runs = tables.production_runs.select(F.col("id").alias("production_run_id"), "line_code",
                                         "farm_code", "created_at")
    return runs.join(stats, "production_run_id")


def _packout_sums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    both = F.col("bins_tipped_weight").isNotNull() & F.col("cartons_weight").isNotNull()
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(F.when(both, F.col("bins_tipped_weight"))).cast("decimal(24,2)").alias("tipped_kg"),
        F.sum(F.when(both, F.col("cartons_weight"))).cast("decimal(24,2)").alias("packed_kg"))
    return out.withColumn("percent_packed", F.try_divide(
        F.col("packed_kg").cast("double") * F.lit(100.0), F.col("tipped_kg").cast("double")))


def farm_packout(tables: PlantTables) -> DataFrame:
    """Pack-out per farm over runs whose two weights are both known, for grower settlement."""
    runs = _weighted_runs(tables).where(F.col("bins_tipped_weight").isNotNull()
                                        & F.col("cartons_weight").isNotNull())
    return _packout_sums(runs, ["farm_code"]).select(
        "farm_code", "runs", "tipped_kg", "packed_kg", "percent_packed")


def line_monthly_packout(tables: PlantTables) -> DataFrame:
    """Pack-out per line (as stored) and month of the run's creation."""
    runs = _weighted_runs(tables).withColumn("month", F.trunc(F.col("created_at"), "month"))
    return _packout_sums(runs, ["line_code", "month"]).select(
        "line_code", "month", "runs", "tipped_kg", "packed_kg", "percent_packed")


def lines_with_multiple_open_runs(tables: PlantTables) -> DataFrame:
    """Lines with two or more open runs; the feed shows the highest run id."""
    runs = open_runs(tables.production_runs, None)
    return runs.groupBy("line_code").agg(
        F.count(F.lit(1)).alias("open_runs"), F.max("id").alias("shown_run")) \
        .where(F.col("open_runs") >= 2)
