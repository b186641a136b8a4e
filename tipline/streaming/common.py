"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tipline.sources.tables import SCHEMAS

_STATE_STORE = "spark.sql.streaming.stateStore"
# Each batch saves only what it changed, and all stores of an executor share one bounded cache.
STATE_ON_DISK = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
}


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Stream Parquet files of plant table ``name`` from ``folder``, oldest file first."""
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch) \
        .parquet(folder)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic partition overwrite)."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*partition_cols).parquet(path)


def schema_with(name: str, *extra: tuple[str, T.DataType]) -> T.StructType:
    """The declared schema of plant table ``name`` plus extra columns."""
    fields = list(SCHEMAS[name].fields) + [T.StructField(n, t, True) for n, t in extra]
    return T.StructType(fields)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its source, surfacing failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB.

    The default store holds all state in memory and copies it in every batch.
    """
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    try:
        for name, value in STATE_ON_DISK.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
