"""Weekly quality kept current as pallet sequences and verdicts arrive.

What a week's figures need is filed under the week: the sequences packed in it
and the pallets that they lie on.  A batch files its rows, looks up the weeks that
their sequences and pallets were filed under before, and computes anew only the
weeks that it touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipline.functions import calendar as cal
from tipline.operators.joins import pallet_key_col
from tipline.plans.quality import weekly_quality_history
from tipline.session import checkpoint_root
from tipline.sources.tables import SCHEMAS, PlantTables
from tipline.streaming.common import schema_with
from tipline.streaming.store import KeyedTable

RESULT_COLUMNS = ["packhouse_code", "iso_year", "iso_week", "pallets_packed", "passed", "rejected",
                  "not_inspected", "percent_rejected"]
FIGURES = [c for c in RESULT_COLUMNS if c not in ("iso_year", "iso_week")]
_WEEK = ("week", T.LongType())


def _week_of(ts: Column) -> Column:
    """ISO year and week as one number: 202428 is week 28 of 2024."""
    return (cal.iso_year_col(ts) * 100 + cal.iso_week_col(ts)).cast("long")


class FiledWeeks:
    """Sequences and pallets filed under the weeks whose figures they are part of."""

    def __init__(self, spark: SparkSession, folder: str):
        week = F.col("week")
        self.pallets = KeyedTable(spark, f"{folder}/pallets", SCHEMAS["pallets"], ["pallet_number"],
                                  order=["updated_at"])
        self.week_sequences = KeyedTable(spark, f"{folder}/week_sequences", schema_with("pallet_sequences", _WEEK),
                                         ["week", "id"], week)
        self.week_pallets = KeyedTable(spark, f"{folder}/week_pallets", schema_with("pallets", _WEEK),
                                       ["week", "pallet_number"], week, ["updated_at"])

    def _weeks_of(self, keys: DataFrame, key: Column) -> DataFrame:
        """``(key, week)`` for every week that sequences with one of the ``keys`` are filed under."""
        name, = keys.columns
        return self.week_sequences.versions().select(key.alias(name), "week") \
            .join(F.broadcast(keys.distinct()), name, "left_semi")

    def file(self, sequences: DataFrame, pallets: DataFrame) -> list[int]:
        """File new or changed rows; return the weeks whose figures may have changed.

        A sequence that was packed anew stays filed under its old week too, so that
        this week learns that it has left.
        """
        packed = sequences.select("id", _week_of(F.col("packed_date_time")).alias("week")).where("week IS NOT NULL")
        weeks = packed.unionByName(self._weeks_of(sequences.select("id"), F.col("id"))).distinct()
        filed = sequences.join(weeks, "id").checkpoint()
        self.week_sequences.merge(filed)

        self.pallets.merge(pallets)
        lying = filed.select(pallet_key_col().alias("pallet_number"), "week").unionByName(
            self._weeks_of(pallets.select("pallet_number"), pallet_key_col())).distinct().checkpoint()
        self.week_pallets.merge(self.pallets.find(lying.select("pallet_number")).join(lying, "pallet_number"))
        return [r[0] for r in lying.select("week").distinct().collect()]

    def tables_of(self, tables: PlantTables, weeks: list[int]) -> PlantTables:
        """The plant tables with only what is filed under ``weeks``."""
        sequences = self.week_sequences.read(weeks).where(_week_of(F.col("packed_date_time")) == F.col("week"))
        pallets = self.week_pallets.read(weeks).drop("week").distinct()
        return tables.with_frames(pallet_sequences=sequences.drop("week"), pallets=pallets)


def result_table(spark: SparkSession, folder: str) -> KeyedTable:
    """The stored figures, one row per week with those of all packhouses."""
    types = {"packhouse_code": T.StringType(), "percent_rejected": T.IntegerType()}
    figures = T.StructType([T.StructField(name, types.get(name, T.LongType())) for name in FIGURES])
    return KeyedTable(spark, f"{folder}/result", T.StructType([
        T.StructField("iso_year", T.IntegerType()), T.StructField("iso_week", T.IntegerType()),
        T.StructField("figures", T.ArrayType(figures))]), ["iso_year", "iso_week"])


def stream_quality(tables: PlantTables, sequence_stream: DataFrame, pallet_stream: DataFrame,
                   folder: str, checkpoint: str, available_now: bool = True):
    """Keep weekly quality in ``folder`` current from streams of sequences and pallets.

    Both streams are read by one query, so that a micro-batch holds what is new
    in either.  A later verdict or an earlier sequence may move a pallet between
    counts or packhouses.  Filing rows again changes nothing, so a batch that was
    stopped is simply repeated.
    """
    checkpoint_root(tables.spark)
    filed, result = FiledWeeks(tables.spark, folder), result_table(tables.spark, folder)

    def apply(batch: DataFrame, _: int) -> None:
        batch = batch.checkpoint()
        weeks = filed.file(batch.where("sequence IS NOT NULL").select("sequence.*"),
                           batch.where("pallet IS NOT NULL").select("pallet.*"))
        if not weeks:
            return
        figures = weekly_quality_history(filed.tables_of(tables, weeks)).groupBy("iso_year", "iso_week") \
            .agg(F.collect_list(F.struct(*FIGURES)).alias("figures"))
        touched = tables.spark.createDataFrame([(w // 100, w % 100) for w in weeks], "iso_year int, iso_week int")
        # A week that lost its last pallet is stored without figures.
        result.merge(touched.join(figures, ["iso_year", "iso_week"], "left"))

    both = sequence_stream.select(F.struct(*SCHEMAS["pallet_sequences"].names).alias("sequence")).unionByName(
        pallet_stream.select(F.struct(*SCHEMAS["pallets"].names).alias("pallet")), allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def quality_result(spark: SparkSession, folder: str) -> DataFrame:
    """The figures that :func:`stream_quality` keeps in ``folder``."""
    return result_table(spark, folder).read().select("iso_year", "iso_week", F.inline("figures")).select(*RESULT_COLUMNS)
