"""Correct miswritten codes in stored tables, and list what deviates.

The reports compare codes exactly, so ``"FULL "`` or ``"Failed"`` silently drops
out of them.  A value is corrected when only case (A to Z) or surrounding white
space separates it from a known code.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipline.sources.tables import PlantTables

# Known codes by table and column: a list of codes, or the pattern of all of them.
KNOWN_CODES: dict[str, dict[str, tuple[str, ...] | str]] = {
    "pallets": {
        "build_status": ("FULL", "PARTIAL"),
        "qc_result_status": ("PASSED", "FAILED", "PENDING"),
    },
    "production_runs": {
        "production_run_status": ("active", "reconfiguring", "completed", "cancelled"),
        "production_run_stage": ("pre_run", "bintipping_only", "bintipping_plus", "carton_labeling_plus",
                                 "labeling_only", "completed"),
        "line_code": "[0-9]+",
    },
}

# Characters with Unicode's White_Space property.
WHITE_SPACE = r"[\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def known_code(value: Column, known: tuple[str, ...] | str) -> Column:
    """The known code that ``value`` stands for, NULL if there is none."""
    bare = F.regexp_replace(value, rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")
    if isinstance(known, str):
        return F.when(bare.rlike(rf"\A(?:{known})\z"), bare)
    small = F.translate(bare, ascii_uppercase, ascii_lowercase)
    found = F.lit(None).cast("string")
    for code in known:
        found = F.when(small == code.translate(_SMALL), F.lit(code)).otherwise(found)
    return found


_SMALL = str.maketrans(ascii_uppercase, ascii_lowercase)


def correct_codes(df: DataFrame, columns: Mapping[str, tuple[str, ...] | str]) -> DataFrame:
    """``df`` with known codes written properly; all other values stay, NULL too."""
    return df.withColumns({c: F.coalesce(known_code(F.col(c), known), F.col(c)) for c, known in columns.items()})


def deviating_codes(df: DataFrame, table: str, columns: Mapping[str, tuple[str, ...] | str]) -> DataFrame:
    """``source, value, corrected, rows`` for every stored value that is no known code as it stands."""
    values = F.array(*[F.struct(F.lit(f"{table}.{c}").alias("source"), F.col(c).alias("value"),
                                known_code(F.col(c), known).alias("corrected"))
                       for c, known in columns.items()])
    return df.select(F.inline(values)) \
        .where(F.col("value").isNotNull() & ~F.col("value").eqNullSafe(F.col("corrected"))) \
        .groupBy("source", "value", "corrected").agg(F.count(F.lit(1)).alias("rows"))


def standardise_codes(tables: PlantTables, warehouse: str, known=None) -> DataFrame:
    """Write corrected copies of the tables in ``known`` below ``warehouse``; list deviating values.

    Other columns and all rows are written unchanged.  ``corrected`` is NULL for
    values that stand for no known code; only these are left for a second run.
    """
    listed = None
    for table, columns in (KNOWN_CODES if known is None else known).items():
        correct_codes(tables[table], columns).write.mode("overwrite").parquet(f"{warehouse}/{table}")
        found = deviating_codes(tables[table], table, columns)
        listed = found if listed is None else listed.unionByName(found)
    return listed
