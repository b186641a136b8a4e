"""A stored table with one row per key, into which batches are merged.

A merge writes its rows into a folder of their own, and a reader takes the newest
row of each key from all folders in use.  Once the rows in these are several times
those of the largest one, the next merge folds them all into a single folder.  So the
work of merging stays in proportion to the rows merged, however old the keys that
a batch comes back to.

A small file lists the folders in use, and is written last.  Readers therefore see
a merge whole or not at all, a merge that stops halfway has changed nothing, and what
it left behind is overwritten by a later one, as are folders that were folded.

One job merges into a table at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipline.streaming.common import overwrite_partitions, read_or_empty

# Folders are folded once they hold this many times the rows of the largest.
FOLD_AT = 4
_IN_USE = "parity int, version bigint, place int, rows bigint"


class KeyedTable:
    """The table at ``path`` with the columns of ``schema``, one row per ``keys``.

    ``block`` gives the number of a row's block from its keys, for tables of which only
    some blocks are read.  Of several rows of one key the one greatest by ``order``
    stays; among equals a merged row replaces the stored one.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                 block: Column | None = None, order: Sequence[str] = ()):
        self.spark, self.path, self.schema = spark, path, schema
        self.keys, self.block, self.order = list(keys), block, list(order)

    def _in_use(self) -> tuple[int, dict[int, int]]:
        """Number of the latest complete merge, and the number of rows in every folder in use."""
        rows = read_or_empty(self.spark, f"{self.path}/in_use", _IN_USE).collect()
        version = max((row.version for row in rows), default=0)
        return version, {row.place: row.rows for row in rows if row.version == version}

    def _folder(self, place: int) -> str:
        return f"{self.path}/rows/place={place}"

    def _stored(self, places: dict[int, int]) -> DataFrame:
        """All rows in the folders, each with the number of the merge that brought it."""
        stored = T.StructType([*self.schema.fields, T.StructField("_merged", T.LongType())])
        if not places:
            return self.spark.createDataFrame([], stored)
        return self.spark.read.schema(stored).parquet(*[self._folder(place) for place in places])

    def _newest(self, rows: DataFrame) -> DataFrame:
        """The row of each key that stays."""
        rest = [c for c in self.schema.names if c not in self.keys]
        best = F.max(F.struct(*[F.col(c).alias(f"_by_{c}") for c in self.order], "_merged", *rest)).alias("_best")
        return rows.groupBy(*self.keys).agg(best).select(
            *[c if c in self.keys else F.col(f"_best.{c}").alias(c) for c in [*self.schema.names, "_merged"]])

    def read(self, blocks: Sequence[int] | None = None) -> DataFrame:
        """The table as of the latest complete merge, or only the numbered blocks of it."""
        rows = self.versions()
        if blocks is not None:
            rows = rows.where(self.block.isin(list(blocks)))
        return self._newest(rows).drop("_merged")

    def find(self, keys: DataFrame) -> DataFrame:
        """The rows of the ``keys``, which go to every task, so that nothing else of the table is moved."""
        return self._newest(self.versions().join(F.broadcast(keys.distinct()), keys.columns, "left_semi")).drop("_merged")

    def versions(self) -> DataFrame:
        """All rows in the folders in use, those included that newer ones replace."""
        return self._stored(self._in_use()[1])

    def merge(self, rows: DataFrame) -> None:
        """Insert ``rows``, or replace those with the same key; merging them again changes nothing."""
        version, places = self._in_use()
        rows = rows.select(*self.schema.names, F.lit(version + 1).cast("long").alias("_merged"))
        fold = sum(places.values()) >= FOLD_AT * max(places.values(), default=1)
        if fold:
            rows = self._newest(self._stored(places).unionByName(rows))
        free = min(set(range(len(places) + 1)) - set(places))
        rows.write.mode("overwrite").parquet(self._folder(free))
        written = self.spark.read.parquet(self._folder(free)).count()
        if written:
            self._switch(version + 1, {free: written} if fold else places | {free: written})

    def _switch(self, version: int, places: dict[int, int]) -> None:
        """Put the folders of a merge to use, by one file beside that of the merge before."""
        rows = [(version % 2, version, place, count) for place, count in places.items()]
        overwrite_partitions(self.spark.createDataFrame(rows, _IN_USE).coalesce(1), f"{self.path}/in_use",
                             ["parity"])
