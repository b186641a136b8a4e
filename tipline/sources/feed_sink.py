"""S3: the keyed KPI feed table, one partition per tick."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_SCHEMA = "event_id string, payload string, as_of timestamp_ntz"


def write_kpi_feed(events: DataFrame, path: str) -> None:
    """Write feed events partitioned by tick, replacing the ticks they contain.

    Dynamic partition overwrite touches only the ``as_of`` partitions present
    in ``events``, so rerunning a tick replaces its snapshot and leaves every
    other tick as it was.
    """
    events.select("event_id", "payload", "as_of").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(path)


def read_kpi_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(path).select("event_id", "as_of", "payload")


