"""The newest payload per KPI event id, held from a stream of feed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_SCHEMA = "event_id string, as_of timestamp_ntz, payload string"


def stream_latest_kpi(events: DataFrame, table: str, checkpoint: str,
                      available_now: bool = True):
    """Keep one row per event id: the payload of its greatest ``as_of``.

    State is one row per event id (metrics times sites or lines), so the
    complete result is small; each micro-batch rewrites the table whole.
    """
    latest = events.groupBy("event_id").agg(
        F.max_by("payload", "as_of").alias("payload"), F.max("as_of").alias("as_of"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("event_id", "as_of", "payload").write.mode("overwrite").parquet(table)

    writer = latest.writeStream.outputMode("complete").foreachBatch(publish) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_kpi_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select("event_id", "as_of", "payload")
