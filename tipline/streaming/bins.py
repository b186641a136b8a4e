"""Streaming jobs over the bins feed: de-duplication, upsert, daily and checkpoint totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipline.functions import calendar as cal
from tipline.functions.calendar import CHECKPOINTS
from tipline.operators.aggregates import checkpoint_totals
from tipline.operators.joins import shift_dimension, weighted_bins
from tipline.sources.tables import SCHEMAS, PlantTables
from tipline.streaming.common import state_on_disk
from tipline.streaming.store import KeyedTable


def stream_bin_dedup(bins_stream: DataFrame, sink: str, checkpoint: str,
                     available_now: bool = True):
    """Pass each bin on once: later copies of an id are dropped however late they come.

    ``dropDuplicates`` on ``id`` without a watermark keeps every seen id, on disk
    and not in memory; the Parquet file sink with its checkpoint makes the output
    exactly-once across restarts.
    """
    writer = bins_stream.dropDuplicates(["id"]).writeStream.format("parquet") \
        .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    with state_on_disk(bins_stream.sparkSession):
        return writer.start()


def bins_table(spark: SparkSession, target: str, block_ids: int = 1_000_000) -> KeyedTable:
    """The stored table of current bins: one row per id, the one recorded last.

    A block holds ``block_ids`` successive ids.
    """
    block = F.coalesce(F.floor(F.col("id") / block_ids), F.lit(-1))
    return KeyedTable(spark, target, SCHEMAS["bins"], ["id"], block, ["recorded_at"])


def upsert_current_bins(bins_stream: DataFrame, target: str, checkpoint: str,
                        available_now: bool = True):
    """Merge arriving bins into the table of current bins at ``target``.

    A row replaces the stored one of its id if recorded at the same time or
    later.  A job stopped at any moment loses nothing: the merge that it was at
    is repeated when it starts again.
    """
    table = bins_table(bins_stream.sparkSession, target)
    writer = bins_stream.writeStream.foreachBatch(lambda batch, _: table.merge(batch)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def _weighted_stream(tables: PlantTables, bins_stream: DataFrame) -> DataFrame:
    shifts = tables.shifts.select(F.col("id").alias("shift_id"), "shift_type_id", "start_date_time")
    return shift_dimension(tables, weighted_bins(tables, shifts, bins_stream))


def _keep_totals(totals: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool, every: str):
    """Merge every total that a micro-batch changed into ``table``.

    The running totals are streaming state, one row per group, so a batch costs what
    its own rows cost.  A total replaces the one before it: repeating a batch counts
    nothing twice.
    """
    writer = totals.writeStream.outputMode("update").foreachBatch(lambda batch, _: table.merge(batch)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def daily_crates_table(spark: SparkSession, folder: str) -> KeyedTable:
    """The stored daily totals, one row per packhouse and business date."""
    schema = T.StructType([T.StructField("packhouse_code", T.StringType()), T.StructField("business_date", T.DateType()),
                           T.StructField("crates", T.DoubleType()), T.StructField("bins", T.LongType())])
    return KeyedTable(spark, f"{folder}/result", schema, ["packhouse_code", "business_date"])


def stream_daily_crates(tables: PlantTables, bins_stream: DataFrame, folder: str,
                        checkpoint: str, available_now: bool = True):
    """Running daily crates per packhouse and business date, late rows applied.

    Every micro-batch adds its rows to the totals of their dates, and the changed
    totals are merged into the result table.  No watermark is used, so nothing is
    dropped for lateness.
    """
    rows = _weighted_stream(tables, bins_stream.where(F.col("tipped_date_time").isNotNull()))
    totals = rows.withColumn("business_date", cal.business_date_col(F.col("tipped_date_time"))) \
        .groupBy("packhouse_code", "business_date").agg(
            F.coalesce(F.sum("weight"), F.lit(0)).cast("double").alias("crates"),
            F.count(F.lit(1)).alias("bins"))
    return _keep_totals(totals, daily_crates_table(tables.spark, folder), checkpoint, available_now, "1 minute")


def daily_crates_result(spark: SparkSession, folder: str) -> DataFrame:
    return daily_crates_table(spark, folder).read()


def throughput_table(spark: SparkSession, folder: str) -> KeyedTable:
    """The stored checkpoint totals, one row per shift."""
    totals = T.ArrayType(T.StructType([T.StructField("checkpoint", T.StringType()),
                                       T.StructField("crates", T.DoubleType())]))
    schema = T.StructType([T.StructField("shift_id", T.LongType()), T.StructField("packhouse_code", T.StringType()),
                           T.StructField("shift_kind", T.IntegerType()), T.StructField("business_date", T.DateType()),
                           T.StructField("totals", totals)])
    return KeyedTable(spark, f"{folder}/result", schema, ["shift_id", "packhouse_code", "shift_kind", "business_date"])


def stream_throughput(tables: PlantTables, bins_stream: DataFrame, folder: str, checkpoint: str,
                      available_now: bool = True, schedule=CHECKPOINTS):
    """Every shift's checkpoint totals, kept current as bins arrive.

    Every micro-batch adds its rows to the totals of their shifts, with all cutoff
    predicates at once, and the changed shifts are merged into the result table.
    No watermark is used, so no late row is dropped.
    """
    rows = _weighted_stream(tables, bins_stream).where(F.col("start_date_time").isNotNull()) \
        .withColumn("business_date", cal.business_date_col(F.col("start_date_time")))
    cutoffs = [(f"c{i}", cal.cutoff_col(F.col("business_date"), cp.offset_minutes)) for i, cp in enumerate(schedule)]
    keys = ("shift_id", "packhouse_code", "shift_kind", "business_date")
    items = F.array(*[F.struct(F.lit(cp.label).alias("checkpoint"),
                               F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("double").alias("crates"))
                      for i, cp in enumerate(schedule)])
    totals = checkpoint_totals(rows, keys, "tipped_date_time", "weight", cutoffs).select(*keys, items.alias("totals"))
    return _keep_totals(totals, throughput_table(tables.spark, folder), checkpoint, available_now, "5 minutes")


def throughput_result(spark: SparkSession, folder: str) -> DataFrame:
    return throughput_table(spark, folder).read().select("shift_id", "packhouse_code", "shift_kind", F.inline("totals"))
