"""Near-duplicate documents by SimHash fingerprints.

Two texts are linked if their 64-bit fingerprints differ in at most 3 bits.
Candidates come from a ring of four 16-bit segments.  If two fingerprints
differ in at most 3 bits, then from one of the segments onwards every chain of
consecutive segments keeps within its share of the budget: no bit in the first
segment, one in the first two, two in the first three.  So the first segment
is equal, and of the four bytes after it at least two are equal, one of them
among the first two.  That gives 20 masks of 32 bits each; fingerprints that
agree under a mask meet in one place, where the chain is checked in full and
the distance last.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipline.llm.common import durable, unused
from tipline.operators.graph import connected_components

MAX_BITS = 3
_AGREEING = [(0, 1), (0, 2), (0, 3), (1, 2), (1, 3)]


def _bytes_mask(places: list[int]) -> int:
    return sum(0xFF << 8 * (p % 8) for p in places)


# For each mask: the bits that agree, and the chains of two and three segments that it starts.
MASKS = [(_bytes_mask([2 * s, 2 * s + 1, 2 * s + 2 + a, 2 * s + 2 + b]),
          _bytes_mask(list(range(2 * s, 2 * s + 4))), _bytes_mask(list(range(2 * s, 2 * s + 6))))
         for s in range(4) for a, b in _AGREEING]


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text's lower-cased word shingles; 0 without words.

    A bit is set if over half of the shingles' hashes (XXH64, seed 42) have it.
    A text of fewer words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    starts = np.append(0, ends[:-1] + 1)[:len(words) - size + 1]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in
                          zip(starts.tolist(), ends[size - 1:].tolist())), "<u8", starts.size)
    ones = np.zeros(64, np.int64)
    for at in range(0, hashes.size, 65_536):
        block = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > hashes.size, bitorder="little").view("<u8")[0])


def _join(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``root`` (every item's smallest known companion) after linking ``left`` to ``right``."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        left, right = left[apart], right[apart]
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(higher := root[root], root):
            root = higher


def link_sorted(mask: np.ndarray, key: np.ndarray, value: np.ndarray, few: int = 64) -> np.ndarray:
    """For rows sorted by mask, key and fingerprint: the row each is linked to, or itself.

    Short runs of equal keys compare every two members.  A long run instead
    looks up each member with one to three of the run's varying bits flipped,
    if that is less work, so effort does not grow with the square of the run.
    """
    root = np.arange(value.size)
    if value.size < 2:
        return root
    two, three = (np.array([m[k] for m in MASKS], np.uint64) for k in (1, 2))

    def close(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        differ, chain = value[left] ^ value[right], mask[left]
        return (np.bitwise_count(differ & two[chain]) <= 1) \
            & (np.bitwise_count(differ & three[chain]) <= 2) & (np.bitwise_count(differ) <= MAX_BITS)

    new = np.append(True, (key[1:] != key[:-1]) | (mask[1:] != mask[:-1]))
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, value.size))
    ends = np.repeat(starts + sizes, sizes)
    left = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= few), sizes))
    for lag in range(1, few):
        left = left[left + lag < ends[left]]
        if not left.size:
            break
        near = left[close(left, left + lag)]
        root = _join(root, near, near + lag)
    for start, size in zip(starts[sizes > few].tolist(), sizes[sizes > few].tolist()):
        run, here = value[start:start + size], np.arange(start, start + size)
        varying = np.bitwise_or.reduce(run ^ run[0])
        bits = [1 << k for k in range(64) if int(varying) >> k & 1]
        if size <= len(bits) ** 3 // 6:
            for lag in range(1, size):
                near = here[:-lag][close(here[:-lag], here[lag:])]
                root = _join(root, near, near + lag)
        else:
            for n in range(1, MAX_BITS + 1):
                for flip in combinations(bits, n):
                    wanted = run ^ np.uint64(sum(flip))
                    at = np.minimum(np.searchsorted(run, wanted), size - 1)
                    found = np.flatnonzero((run[at] == wanted) & (wanted > run))
                    root = _join(root, here[found], here[at[found]])
    return root


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all distinct values of ``fingerprint`` within 3 bits.

    Members of one group under a mask are linked to the group's smallest
    companion, not to each other, so there are at most 20 links a value.
    """
    keys = F.array(*[F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(
        F.lit(m[0] - (1 << 64) if m[0] >> 63 else m[0])).alias("key")) for k, m in enumerate(MASKS)])
    sorted_rows = fingerprints.select("fingerprint").distinct() \
        .select("fingerprint", F.inline(keys)).repartition("mask", "key") \
        .sortWithinPartitions("mask", "key", F.col("fingerprint").bitwiseXOR(F.lit(-1 << 63)))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.zeros(0, np.int64)] * 3

        def linked(columns: list[np.ndarray]) -> pa.RecordBatch:
            value, mask, key = columns
            root = link_sorted(mask, key, value.view(np.uint64))
            moved = np.flatnonzero(root != np.arange(root.size))
            return pa.RecordBatch.from_arrays([pa.array(value[moved]), pa.array(value[root[moved]])],
                                              ["a", "b"])

        for batch in batches:
            held = [np.concatenate([old, c.to_numpy(zero_copy_only=False).astype(np.int64)])
                    for old, c in zip(held, batch.columns)]
            if held[0].size < 200_000:
                continue
            # The last run of equal keys may go on in the next batch.
            other = np.flatnonzero((held[1] != held[1][-1]) | (held[2] != held[2][-1]))
            cut = int(other[-1]) + 1 if other.size else 0
            if cut:
                yield linked([c[:cut] for c in held])
                held = [c[cut:] for c in held]
        if held[0].size:
            yield linked(held)

    return sorted_rows.mapInArrow(links, "a bigint, b bigint").distinct()


def _grouped(docs: DataFrame, shingle: int, row: Column) -> DataFrame:
    """``doc_id, row, fingerprint, least`` of every row.

    ``least`` is the smallest ``doc_id, row`` of the row's near-duplicate group
    among those with an id.
    """
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64,
                                    len(texts)).view(np.int64))

    hasher = F.arrow_udf(hashed, "bigint").asNondeterministic()
    own = durable(docs.select("doc_id", row.alias("row"), hasher(F.col("text").cast("binary")).alias("fingerprint")))
    links = durable(fingerprint_links(own))
    first = own.groupBy("fingerprint").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "row"))).alias("_first"))
    linked = connected_components(links, "a", "b").select(
        F.col("node").alias("fingerprint"), F.col("component").alias("_group"))
    grouped = first.join(linked, "fingerprint", "left") \
        .withColumn("_group", F.coalesce("_group", "fingerprint"))
    least = grouped.groupBy("_group").agg(F.min("_first").alias("least"))
    classes = durable(grouped.join(least, "_group").select("fingerprint", "least"))
    return own.join(classes, "fingerprint").select("doc_id", "row", "fingerprint", "least")


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    ``fingerprint`` is a 64-bit integer; ``component_id`` is the smallest
    ``doc_id`` reachable over links, the row's own included (null only if no
    row reached has an id).  Null and empty texts have fingerprint 0 and are
    linked like others.  Exact copies share a fingerprint and are handled as
    one value.  Extra columns are left out.
    """
    return _grouped(docs, shingle, F.lit(0)).select("doc_id", "fingerprint", F.col("least.doc_id").alias("component_id"))


def keep_one(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest ``doc_id``.

    Rows that share an id are told apart by a hash of all their columns, which
    also chooses between them within a group.  Rows that are equal in every
    column count once.  Rows without an id are kept.
    """
    # The hash passes over nulls, so where they stand is hashed too.
    row = F.xxhash64(*docs.columns, *[F.isnull(c) for c in docs.columns])
    name = unused(docs, "row")
    extra = _grouped(docs, shingle, row).where(F.struct("doc_id", "row") != F.col("least")) \
        .where("doc_id IS NOT NULL").select("doc_id", F.col("row").alias(name)).distinct()
    return docs.withColumn(name, row).join(extra, ["doc_id", name], "left_anti") \
        .select(*docs.columns).dropDuplicates()
