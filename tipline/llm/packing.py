"""Packing of tokenised documents into sequences of fixed capacity.

The packing rule is best-two-fit: a sequence is filled greedily with the
longest pieces that fit, then its shortest piece gives way to two other pieces
if those fill the remaining gap more tightly.

Pieces of equal length are interchangeable, so the rule runs on the number of
pieces of each length (at most ``capacity`` numbers, whatever the corpus holds)
and yields patterns, each repeated as often as its pieces last.  Spark then
numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipline.llm.common import durable
from tipline.llm.tokens import encoder, in_groups

# Packing ends pipelines whose earlier steps still hold memory in the same processes.
MOST_KNOWN = 500_000
PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


def token_pieces(docs: DataFrame, tokenizer: bytes, capacity: int = 4096,
                 end_id: int = 1) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32``.

    A document is the ids of its whole text and then ``end_id``; a null or
    empty text is the end id alone.  Only documents longer than ``capacity``
    are cut.  ``ids_crc32`` covers the ids as little-endian 32-bit integers.
    """
    end = np.array([end_id], "<u4").tobytes()
    step = capacity * 4

    def cut(texts: pa.Array) -> pa.Array:
        rows = []
        for group in in_groups(texts):
            for ids in encoder(tokenizer, MOST_KNOWN).encode(group):
                ids += end
                rows.append([{"piece": k, "start": at // 4, "length": len(part) // 4,
                              "ids_crc32": crc32(part)}
                             for k, at in enumerate(range(0, len(ids), step))
                             for part in (ids[at:at + step],)])
        return pa.array(rows, pa.list_(pa.struct([
            ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
            ("ids_crc32", pa.int64())])))

    pieces = F.arrow_udf(cut, PIECES)
    return docs.select("doc_id", F.inline(pieces(F.col("text"))))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns ``({length: pieces per sequence}, sequences)`` that use up ``counts``."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    while (present := np.flatnonzero(left)).size:
        pattern, gap = Counter(), capacity
        while (fits := present[:np.searchsorted(present, gap, "right")]).size:
            length = int(fits[-1])
            take = min(int(left[length]) - pattern[length], gap // length)
            if take:
                pattern[length] += take
                gap -= take * length
            present = fits[:-1]
        if gap:
            _swap_shortest(pattern, left, gap)
        times = min(int(left[length]) // n for length, n in pattern.items())
        for length, n in pattern.items():
            left[length] -= n * times
        plan.append((dict(pattern), times))
    return plan


def _swap_shortest(pattern: Counter, left: np.ndarray, gap: int) -> None:
    """Replace the shortest piece by the two unpacked ones that fill its room best, if better."""
    shortest = min(pattern)
    room = gap + shortest
    free = left.copy()
    for length, n in pattern.items():
        free[length] -= n
    lengths = np.flatnonzero(free)
    first = lengths[lengths < room]
    at = np.searchsorted(lengths, room - first, "right") - 1
    first, second = first[at >= 0], lengths[at[at >= 0]]
    # Two of one length need two such pieces; else the next shorter length is taken.
    lone = (first == second) & (free[first] < 2)
    shorter = np.searchsorted(lengths, second) - 1
    second = np.where(lone, np.where(shorter >= 0, lengths[np.maximum(shorter, 0)], 0), second)
    first, second = first[second > 0], second[second > 0]
    if first.size and (best := int(np.argmax(first + second))) >= 0 \
            and first[best] + second[best] > shortest:
        pattern[shortest] -= 1
        if not pattern[shortest]:
            del pattern[shortest]
        pattern[int(first[best])] += 1
        pattern[int(second[best])] += 1


class _Places:
    """Where the n-th piece of a length goes, as sorted arrays."""

    RANKS = 1 << 49

    def __init__(self, plan: list[tuple[dict[int, int], int]]):
        rows, used, sequence = [], Counter(), 0
        for pattern, times in plan:
            offset = 0
            for length in sorted(pattern, reverse=True):
                n = pattern[length]
                rows.append((length * self.RANKS + used[length], used[length], n, sequence, offset))
                used[length] += n * times
                offset += n * length
            sequence += times
        self.key, self.rank, self.per_sequence, self.sequence, self.offset = \
            np.array(sorted(rows), np.int64).reshape(-1, 5).T.copy()

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.key, length * self.RANKS + rank, "right") - 1
        whole, slot = np.divmod(rank - self.rank[at], self.per_sequence[at])
        return self.sequence[at] + whole, self.offset[at] + slot * length


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; every sequence is gapless from 0.

    ``pieces`` has a ``length`` from 1 to ``capacity``; its other columns are
    kept.  No pieces give no sequences.  Pieces of one length are numbered
    within the task that made them and then across tasks, so a length that
    most pieces share is still handled by many tasks.
    """
    stored = durable(pieces.withColumn("_task", F.spark_partition_id()))
    counts = durable(stored.groupBy("length", "_task").count())
    totals = {r["length"]: r["n"] for r in
              counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = _Places(plan_sequences(totals, capacity))

    earlier = Window.partitionBy("length").orderBy("_task")
    bases = counts.select("length", "_task", (F.sum("count").over(earlier) - F.col("count"))
                          .alias("_base"))
    within = Window.partitionBy("length", "_task").orderBy(
        *[c for c in ("doc_id", "piece", "ids_crc32") if c in pieces.columns] or ["length"])
    ranked = stored.withColumn("_n", F.row_number().over(within)).join(bases, ["length", "_task"]) \
        .withColumn("_rank", F.col("_base") + F.col("_n") - 1)

    def place(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for length, rank in parts:
            sequence, offset = places.of(length.to_numpy(False), rank.to_numpy(False))
            yield pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)],
                                             ["sequence_id", "offset"])

    placed = F.arrow_udf(place, "sequence_id bigint, offset bigint").asNondeterministic()
    return ranked.withColumn("_place", placed(F.col("length").cast("long"), F.col("_rank"))) \
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer: bytes, capacity: int = 4096,
                   end_id: int = 1) -> DataFrame:
    """Every document's pieces and their places in as few sequences as the rule needs.

    Repeated documents are packed once per row; rows without an id are packed
    like others; extra columns are left out.
    """
    return pack(token_pieces(docs, tokenizer, capacity, end_id), capacity)
