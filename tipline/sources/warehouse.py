"""Load the plant tables into the warehouse with declared schemas and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipline.sources.tables import PLANT_TABLES, SCHEMAS, table_scan

REPORT_SCHEMA = ("table_name string, rows bigint, distinct_rows bigint, null_keys bigint, "
                 "repeated_keys bigint, bad_rows bigint")


def key_report(df: DataFrame, key: str) -> dict[str, int]:
    """Row, distinct-row, NULL-key and repeated-key counts of one table, read once.

    Equal rows are counted first, so that a hot key arrives at its group as few rows.
    """
    n, distinct = "_rows_of_key", "_distinct_of_key"
    own = F.col(key)
    keys = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(n)) \
        .groupBy(own).agg(F.sum(n).alias(n), F.count(F.lit(1)).alias(distinct))
    counts = keys.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(distinct), F.lit(0)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(own.isNull(), F.col(n))), F.lit(0)).alias("null_keys"),
        F.count(F.when(own.isNotNull() & (F.col(n) > 1), 1)).alias("repeated_keys")).first().asDict()
    return counts | {"bad_rows": counts["null_keys"]}


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the warehouse table at ``path`` and return the table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def load_domain_tables(spark: SparkSession, source: str, warehouse: str,
                       names=PLANT_TABLES) -> DataFrame:
    """Read each table with its declared schema, write it to the warehouse, report counts.

    A file whose columns or types differ from the declaration fails the job
    before anything is written.  Rows with a NULL key (the first column) go
    to ``<warehouse>/quarantine/<table>``; all other rows are written
    unchanged to ``<warehouse>/<table>``.
    """
    frames = {name: table_scan(spark, source, name) for name in names}
    report = []
    for name, df in frames.items():
        key = SCHEMAS[name].fields[0].name
        counts = key_report(df, key)
        df.where(F.col(key).isNotNull()).write.mode("overwrite").parquet(f"{warehouse}/{name}")
        df.where(F.col(key).isNull()).write.mode("overwrite").parquet(
            f"{warehouse}/quarantine/{name}")
        report.append((name, counts["rows"], counts["distinct_rows"], counts["null_keys"],
                       counts["repeated_keys"], counts["bad_rows"]))
    return spark.createDataFrame(report, REPORT_SCHEMA)
