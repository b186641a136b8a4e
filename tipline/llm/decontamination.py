"""Removal of training text that repeats benchmark items.

Both sides are reduced to lower-case words.  Every run of 13 consecutive words
of an item is a window (a shorter item is one window).  The windows' hashes
are sent to all tasks, which slide over each document and compare the words
themselves wherever a hash matches.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipline.llm.common import durable, unused

WINDOW = 13
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
# ASCII letters fold to lower case, other ASCII characters but digits separate words.
_FOLD = bytes(c if c >= 0x80 or chr(c).isdigit() else ord(chr(c).lower()) if chr(c).isalpha() else 32
              for c in range(256))
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(WINDOW)], np.uint64)
HITS = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<bigint>>"
_HIT_TYPES = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.int64()))])


def words_of(text: bytes | None) -> list[bytes]:
    """The normalised words of a UTF-8 text; a null has none."""
    return (text or b"").translate(_FOLD).split()


class WindowIndex:
    """The windows of a set of benchmark items.

    Items are kept as one array of word numbers.  A window is a place in it, and
    belongs to the item that the place lies in.
    """

    def __init__(self, items: Iterable[tuple[int | None, bytes | None]]):
        self.vocabulary: dict[bytes, int] = {}
        self.items, starts, ids = [], array("q"), array("i")
        for item, text in items:
            if words := words_of(text):
                self.items.append(item)
                starts.append(len(ids))
                ids.extend(self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words)
        self.ids, self.starts = np.array(ids, np.int32), np.array(starts, np.int64)
        lengths = np.diff(np.append(self.starts, self.ids.size))
        sizes = np.minimum(lengths, WINDOW)
        self.by_size = {}
        for size in np.unique(sizes).tolist():
            n = lengths[sizes == size] - size + 1
            at = np.repeat(self.starts[sizes == size] - np.cumsum(n) + n, n) + np.arange(n.sum())
            hashes = self._hash(self.ids, at, size)
            order = np.argsort(hashes, kind="stable")
            self.by_size[size] = hashes[order], at[order].astype(np.int32)

    @staticmethod
    def _hash(ids: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        total = np.zeros(at.size, np.uint64)
        for k in range(size):
            total += ids[at + k].astype(np.uint64) * _FACTORS[k]
        return total

    def hits(self, text: bytes | None) -> tuple[int, list[tuple[int, int]], set[int]]:
        """Number of words, the word spans covered by windows (end exclusive), the items."""
        words = words_of(text)
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        edges, items = np.zeros(len(words) + 1, np.int64), set()
        unknown = np.append(0, np.cumsum(ids == 0))
        for size, (hashes, places) in self.by_size.items():
            at = np.flatnonzero(unknown[size:] == unknown[:-size])  # all words are in the benchmark
            if not at.size:
                continue
            own = self._hash(ids, at, size)
            low, high = (np.searchsorted(hashes, own, side) for side in ("left", "right"))
            some = high > low
            at, low, high = at[some], low[some], high[some]
            # Each distinct document window is compared with each benchmark window of its hash.
            _, once, back = np.unique(low, return_index=True, return_inverse=True)
            n = (high - low)[once]
            which = np.repeat(np.arange(once.size), n)
            entry = np.arange(which.size) - np.repeat(np.cumsum(n) - n, n) + low[once][which]
            same = np.ones(which.size, bool)
            for k in range(size):
                same &= self.ids[places[entry] + k] == ids[at[once][which] + k]
            owners = np.searchsorted(self.starts, places[entry[same]], "right") - 1
            items.update(self.items[k] for k in np.unique(owners))
            real = np.zeros(once.size, bool)
            real[which[same]] = True
            at = at[real[back]]
            np.add.at(edges, at, 1)
            np.add.at(edges, at + size, -1)
        covered = np.append(0, np.cumsum(edges) > 0).astype(np.int8)
        change = np.diff(covered)
        spans = zip(np.flatnonzero(change == 1).tolist(), np.flatnonzero(change == -1).tolist())
        return len(words), list(spans), items - {None}


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _scan(index: WindowIndex) -> Column:
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            n_words, spans, items = index.hits(text.as_py())
            rows.append({"n_words": n_words, "spans": [{"start": a, "end": b} for a, b in spans],
                         "items": sorted(items)})
        return pa.array(rows, _HIT_TYPES)

    return F.arrow_udf(scan, HITS).asNondeterministic()(F.col("text").cast("binary"))


def _united(hits: pa.Array) -> pa.Array:
    """Hits whose spans and items come from several scans, each named once."""
    return pa.array([{"n_words": h["n_words"], "items": sorted(set(h["items"])), "spans": [
        {"start": a, "end": b} for a, b in _merge([(s["start"], s["end"]) for s in h["spans"]])]}
        for h in hits.to_pylist()], _HIT_TYPES)


def find_hits(docs: DataFrame, benchmark: DataFrame, column: str = "hits",
              block_bytes: int = 16_000_000) -> DataFrame:
    """``docs`` with a new column: ``n_words``, merged word ``spans`` and ``items``.

    Each row is judged by itself, so repeated rows and rows without an id get
    their own results.  Null texts have no words.  Benchmark rows with a null
    text have no windows; those without an id cause hits but are not listed.

    The index is broadcast.  A benchmark of more than ``block_bytes`` is cut
    into blocks of about that size.  The documents are then numbered and scanned
    once for each block, and only numbers and hits are stored and put together.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary"))

    def index(block: int) -> WindowIndex:
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        return WindowIndex(tuple(r) for r in own.toLocalIterator())

    if blocks == 1:
        return docs.withColumn(column, _scan(index(0)))
    row = unused(docs, "row")
    numbered = durable(docs.withColumn(row, F.monotonically_increasing_id()))
    scans = [durable(numbered.select(row, _scan(index(block)).alias("hits"))) for block in range(blocks)]
    hits = reduce(DataFrame.unionByName, scans).groupBy(row).agg(F.struct(
        F.max("hits.n_words").alias("n_words"), F.flatten(F.collect_list("hits.spans")).alias("spans"),
        F.flatten(F.collect_list("hits.items")).alias("items")).alias(column))
    hits = hits.withColumn(column, F.arrow_udf(_united, HITS)(column))
    return numbered.join(hits, row).drop(row)


def _words_hit(column: str) -> Column:
    return F.aggregate(F.col(column)["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def _contaminated(column: str) -> Column:
    """Whether at least a twentieth of the words, and one at all, lie in benchmark windows."""
    return (_words_hit(column) > 0) & (_words_hit(column) * 20 >= F.col(column)["n_words"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, items, contaminated`` of every document."""
    return find_hits(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", "hits.n_words", _words_hit("hits").alias("n_hit"), "hits.items",
        _contaminated("hits").alias("contaminated"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    hits = unused(docs, "hits")
    return find_hits(docs, benchmark, hits).where(~_contaminated(hits)).drop(hits)


def remove_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the words that benchmark windows cover cut from ``text``.

    What stands between two removed words goes too; the rest of a text, and
    texts without hits, stay as they are.
    """
    hits = unused(docs, "hits")

    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts.to_pylist(), found.to_pylist()):
            if own["spans"]:
                places = [m.span() for m in _WORD.finditer(text)]
                kept, at = [], 0
                for span in own["spans"]:
                    kept.append(text[at:places[span["start"]][0]])
                    at = places[span["end"] - 1][1]
                text = b"".join(kept) + text[at:]
            rows.append(text)
        return pa.array(rows, pa.binary())

    kept = F.arrow_udf(cut, "binary").asNondeterministic()
    return find_hits(docs, benchmark, hits) \
        .withColumn("text", kept(F.col("text").cast("binary"), F.col(hits)).cast("string")).drop(hits)
