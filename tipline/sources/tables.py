"""Declared schemas of the plant tables and a lazy, checked table loader."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_ID = T.LongType()
_STR = T.StringType()
_INT = T.IntegerType()
_TS = T.TimestampNTZType()
_HOURS = T.DecimalType(6, 2)
_KG = T.DecimalType(14, 2)

# Column names and types of the twelve plant tables.  The first column of each
# table is its key.
PLANT_SCHEMAS: dict[str, T.StructType] = {
    "commodities": _schema(("id", _ID), ("commodity_code", _STR), ("description", _STR),
                           ("equivalent_bins", T.DecimalType(12, 4))),
    "rmt_varieties": _schema(("id", _ID), ("commodity_id", _ID), ("rmt_variety_code", _STR)),
    "rmt_products": _schema(("id", _ID), ("rmt_variety_id", _ID), ("rmt_product_code", _STR)),
    "fg_products": _schema(("id", _ID), ("fg_code", _STR)),
    "resources": _schema(("id", _ID), ("resource_code", _STR), ("resource_type", _STR),
                         ("parent_id", _ID), ("description", _STR)),
    "shift_types": _schema(("id", _ID), ("packhouse_resource_id", _ID),
                           ("day_night_or_custom", _INT), ("description", _STR)),
    "shifts": _schema(("id", _ID), ("shift_type_id", _ID), ("start_date_time", _TS),
                      ("end_date_time", _TS), ("running_hours_at_10", _HOURS),
                      ("running_hours_at_14", _HOURS), ("running_hours_at_17", _HOURS),
                      ("running_hours_at_21", _HOURS), ("running_hours_at_0020", _HOURS),
                      ("running_hours_at_03", _HOURS), ("created_at", _TS)),
    "bins": _schema(("id", _ID), ("bin_number", _STR), ("shift_id", _ID), ("rmt_product_id", _ID),
                    ("gross_weight_kg", T.DoubleType()), ("tipped_date_time", _TS),
                    ("recorded_at", _TS), ("notes", _STR)),
    "production_runs": _schema(("id", _ID), ("packhouse_resource_id", _ID), ("line_code", _STR),
                               ("production_run_status", _STR), ("production_run_stage", _STR),
                               ("production_run_number", _INT), ("production_run_code", _STR),
                               ("farm_code", _STR), ("batch_code", _STR),
                               ("product_class_id", _ID), ("treatment_id", _ID),
                               ("track_indicator_id", _ID), ("size_id", _ID), ("rank", _INT),
                               ("created_at", _TS)),
    "production_run_stats": _schema(("production_run_id", _ID), ("bins_tipped", _ID),
                                    ("bins_tipped_weight", _KG), ("cartons_printed", _ID),
                                    ("cartons_weight", _KG), ("pallets_completed", _ID),
                                    ("updated_at", _TS)),
    "pallets": _schema(("pallet_number", _STR), ("build_status", _STR), ("qc_result_status", _STR),
                       ("ppecb_inspection_id", _ID), ("carton_quantity", _INT), ("updated_at", _TS)),
    "pallet_sequences": _schema(("id", _ID), ("pallet_number", _STR),
                                ("scrapped_pallet_number", _STR), ("pallet_sequence_number", _INT),
                                ("production_run_id", _ID), ("fg_product_id", _ID),
                                ("carton_quantity", _INT), ("packed_date_time", _TS)),
}

# Logs that some plants export besides: earlier states of runs and pallets, and
# in-house fruit checks.
LOG_SCHEMAS: dict[str, T.StructType] = {
    "production_run_readings": _schema(
        ("id", _ID), ("production_run_id", _ID), ("read_at", _TS), ("production_run_status", _STR),
        ("production_run_stage", _STR), ("bins_tipped", _ID), ("cartons_printed", _ID),
        ("pallets_completed", _ID), ("bins_tipped_weight", _KG), ("cartons_weight", _KG)),
    "pallet_changes": _schema(
        ("id", _ID), ("pallet_number", _STR), ("changed_at", _TS), ("build_status", _STR),
        ("qc_result_status", _STR), ("ppecb_inspection_id", _ID), ("carton_quantity", _INT)),
    "pallet_samples": _schema(
        ("id", _ID), ("pallet_number", _STR), ("sampled_at", _TS), ("fruit_checked", _INT),
        ("fruit_defective", _INT), ("firmness_kg", T.DoubleType()),
        ("pulp_temperature_c", T.DoubleType())),
}

PLANT_TABLES = tuple(PLANT_SCHEMAS)
SCHEMAS = PLANT_SCHEMAS | LOG_SCHEMAS


class SchemaMismatch(ValueError):
    """A table's columns or types differ from its declared schema."""


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail unless ``df`` has exactly the declared columns and types of ``name``."""
    declared = {f.name: f.dataType for f in SCHEMAS[name].fields}
    actual = {f.name: f.dataType for f in df.schema.fields}
    if declared != actual:
        missing = sorted(set(declared) - set(actual))
        extra = sorted(set(actual) - set(declared))
        wrong = sorted(c for c in set(declared) & set(actual) if declared[c] != actual[c])
        raise SchemaMismatch(
            f"table {name}: missing {missing}, unexpected {extra}, wrong types {wrong}")
    return df.select(*declared)


def table_scan(spark: SparkSession, source: str, name: str, fmt: str = "parquet",
               check: bool = True) -> DataFrame:
    """Read table ``name`` stored as ``<source>/<name>.<fmt>`` and check its schema.

    Parquet is the default; the scan stays lazy so that filters and column
    pruning reach the file reader.  The check only reads file metadata.
    """
    df = spark.read.format(fmt).load(f"{source.rstrip('/')}/{name}.{fmt}")
    return check_schema(df, name) if check and name in SCHEMAS else df


class PlantTables:
    """Lazy access to the plant tables of one source, by name or attribute.

    ``PlantTables(spark, "/data/plant")`` reads Parquet files named after the
    tables; ``PlantTables.from_frames(spark, {...})`` wraps DataFrames that
    already exist, such as streamed micro-batches or test rows.
    """

    def __init__(self, spark: SparkSession, source: str | None = None, fmt: str = "parquet",
                 check: bool = True, frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.source = source
        self.fmt = fmt
        self.check = check
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "PlantTables":
        return cls(spark, frames=frames)

    def with_frames(self, **frames: DataFrame) -> "PlantTables":
        """A copy whose named tables are replaced by the given DataFrames."""
        merged = {n: self[n] for n in self._frames}
        merged.update(frames)
        copy = PlantTables(self.spark, self.source, self.fmt, self.check, merged)
        return copy

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.source is None:
                raise KeyError(name)
            self._frames[name] = table_scan(self.spark, self.source, name, self.fmt, self.check)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc
