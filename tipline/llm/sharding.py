"""Deal documents into shards of near equal size, equal texts staying together.

Groups of equal texts, largest first, go to the shard whose remaining capacity
they fit most tightly.  The driver packs a bounded number of items: each group
that holds a notable share of all bytes is one, and the small rest is gathered
into bundles of about that size.  Only hashes and sizes are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipline.llm.common import durable, unused

MOST_ITEMS = 10_000
SHARD_TYPES = "item bigint, shard int"


class RoomTree:
    """Shards in order of their remaining capacity, as a treap: a search tree that random ranks keep shallow."""

    def __init__(self):
        self.root, self.seed = None, 1

    def _split(self, node, key):
        """The parts of a tree below ``key`` and from it on."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], rest = self._split(node[3], key)
            return node, rest
        rest, node[2] = self._split(node[2], key)
        return rest, node

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._join(low[3], high)
            return low
        high[2] = self._join(low, high[2])
        return high

    def add(self, room: int, shard: int) -> None:
        self.seed = self.seed * 48271 % 2147483647
        low, high = self._split(self.root, (room, shard))
        self.root = self._join(self._join(low, [(room, shard), self.seed, None, None]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the least room of at least ``size``, and its shard."""
        node, best = self.root, None
        while node:
            if node[0][0] >= size:
                node, best = node[2], node[0]
            else:
                node = node[3]
        if best:
            low, high = self._split(self.root, best)
            self.root = self._join(low, self._split(high, (best[0], best[1] + 1))[1])
        return best


def pack_best_fit(sizes: list[int], capacity: int) -> list[int]:
    """The shard of each of ``sizes``, which fall; a size above ``capacity`` has a shard of its own."""
    tree, shards, placed = RoomTree(), 0, []
    for size in sizes:
        room, shard = tree.take_tightest(size) or (capacity, shards)
        shards = max(shards, shard + 1)
        if room > size:
            tree.add(room - size, shard)
        placed.append(shard)
    return placed


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """The shard of each of ``sizes``, which fall, for the least capacity found that needs no more than ``shards``."""
    rest, alone = sum(sizes), 0
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) > rest:
        rest, alone = rest - sizes[alone], alone + 1  # larger than a fair share of what is left
    low = max(1, math.ceil(rest / (shards - alone)))
    slack = max(1, low // 100_000)
    while max(placed := pack_best_fit(sizes, low + slack), default=0) >= shards:
        slack *= 2
    return placed


@dataclass
class ShardPlan:
    """Where groups go: large ones by their hash, all others by the bundle that it falls into."""

    large: DataFrame
    bundled: DataFrame
    bundles: int

    def add_shard(self, docs: DataFrame, group: str, name: str = "shard") -> DataFrame:
        """``docs`` with the shard of each row; no row is shuffled.  ``group`` names the hash of its text."""
        large = self.large.select(F.col("item").alias("_large"), F.col("shard").alias("_alone"))
        bundled = self.bundled.select(F.col("item").alias("_bundle"), F.col("shard").alias("_together"))
        return docs.join(F.broadcast(large), F.col(group) == F.col("_large"), "left") \
            .join(F.broadcast(bundled), _bundle(group, self.bundles) == F.col("_bundle"), "left") \
            .select(*docs.columns, F.coalesce("_alone", "_together").alias(name))


def _bundle(group: str, bundles: int) -> Column:
    return F.pmod(F.xxhash64(group), F.lit(bundles))


def plan_shards(rows: DataFrame, shards: int, most_items: int = MOST_ITEMS) -> ShardPlan:
    """Plan ``shards`` for rows with a ``size`` and the hash of their text, ``group``.

    A group larger than a shard's fair share has a shard of its own.  At most
    ``most_items`` groups are large enough to be packed by themselves, and there are
    as many bundles; these are all that the driver sees and that is broadcast.
    """
    spark = rows.sparkSession
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    least = (rows.agg(F.sum("size")).first()[0] or 0) // most_items + 1
    item = F.when(F.col("size") >= least, F.col("group")).otherwise(_bundle("group", most_items))
    items = groups.groupBy((F.col("size") >= least).alias("large"), item.alias("item")) \
        .agg(F.sum("size").alias("size")).collect()
    items.sort(key=lambda r: (-r["size"], r["large"], r["item"]))
    placed = pack_evenly([r["size"] for r in items], shards)
    large, bundled = ([(r["item"], shard) for r, shard in zip(items, placed) if r["large"] == kind]
                      for kind in (True, False))
    return ShardPlan(spark.createDataFrame(large, SHARD_TYPES), spark.createDataFrame(bundled, SHARD_TYPES), most_items)


def number_slots(rows: DataFrame, shard: str = "shard", name: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Rows are numbered within the task that holds them and then across tasks, so
    that a shard is never gathered in one place.
    """
    stored = durable(rows.withColumn("_task", F.spark_partition_id())
                     .withColumn("_row", F.monotonically_increasing_id()))
    counts = stored.groupBy(shard, "_task").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(shard).orderBy("_task")) - F.col("_rows")
    within = F.row_number().over(Window.partitionBy(shard, "_task").orderBy("_row"))
    return stored.withColumn("_at", within).join(counts.select(shard, "_task", before.alias("_before")),
                                                 [shard, "_task"]) \
        .select(*rows.columns, (F.col("_before") + F.col("_at") - 1).cast("long").alias(name))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row, for ``shards`` shards numbered from 0.

    ``size`` is the text's UTF-8 bytes and 8 more for the row itself.  A null text is
    dealt like an empty one.  Rows that repeat an id or lack one are dealt like
    others; other columns are left out.  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = durable(docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group")))
    return number_slots(plan_shards(rows, shards).add_shard(rows, "group").drop("group"))


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write whole rows of ``docs`` as Parquet, one folder ``shard=N`` for each shard that has rows."""
    group, shard = unused(docs, "group"), unused(docs, "shard")
    keyed = docs.withColumn(group, F.xxhash64(F.coalesce("text", F.lit(""))))
    sizes = keyed.select(F.col(group).alias("group"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 8)
                         .cast("long").alias("size"))
    plan_shards(durable(sizes), shards).add_shard(keyed, group, shard).drop(group) \
        .write.partitionBy(shard).parquet(path)
