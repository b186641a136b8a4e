"""Token ids of a corpus as compressed byte planes.

A stored row holds a run of whole documents.  Their ids form one stream, cut
into blocks of fixed size; each block is transposed into four byte planes
(all lowest bytes, then all second bytes, ...), and each plane is one
zstandard frame.  High planes are nearly constant and vanish when compressed.
The row's ``plane_ends`` index tells where each frame ends, so a block can be
read by itself.  The rows are Parquet, written by Spark, so that any store
that Spark can write will do and a lost executor's part is written again.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipline.llm.tokens import encoder, in_groups

SEGMENT = ("part int, part_start bigint, doc_ids array<bigint>, lengths array<bigint>, "
           "block_ids int, plane_ends array<bigint>, planes binary")
_SEGMENT_TYPES = pa.schema([
    ("part", pa.int32()), ("part_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("block_ids", pa.int32()),
    ("plane_ends", pa.list_(pa.int64())), ("planes", pa.binary())])


def to_planes(ids: bytes, block_ids: int) -> tuple[bytes, list[int]]:
    """Little-endian 32-bit ids as compressed byte planes, and where each frame ends."""
    compress = zstandard.ZstdCompressor(level=3).compress
    frames = [compress(plane.tobytes())
              for at in range(0, len(ids), block_ids * 4)
              for plane in np.frombuffer(ids[at:at + block_ids * 4], np.uint8).reshape(-1, 4).T]
    return b"".join(frames), np.cumsum([len(f) for f in frames], dtype=np.int64).tolist()


def from_planes(planes: bytes, plane_ends: list[int]) -> bytes:
    """The ids that :func:`to_planes` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    raw = [np.frombuffer(expand(planes[lo:hi]), np.uint8)
           for lo, hi in zip([0, *plane_ends], plane_ends)]
    return b"".join(np.stack(raw[k:k + 4], axis=1).tobytes() for k in range(0, len(raw), 4))


def write_token_files(docs: DataFrame, tokenizer: bytes, path: str, end_id: int = 2,
                      block_ids: int = 65_536, segment_ids: int = 1_000_000) -> None:
    """Encode every whole text, append ``end_id`` and write the ids in order of ``doc_id``.

    A null or empty text is the end id alone.  Rows without an id come first;
    rows that repeat an id follow each other.  A stored row ends with the first
    document that takes it to ``segment_ids`` ids.  An empty table writes an
    empty folder of the same form.
    """
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        ids, doc_ids, lengths, size = [], [], [], 0

        def stored() -> pa.RecordBatch:
            planes, ends = to_planes(b"".join(ids), block_ids)
            return pa.RecordBatch.from_pylist([{
                "part": part, "part_start": start, "doc_ids": doc_ids, "lengths": lengths,
                "block_ids": block_ids, "plane_ends": ends, "planes": planes}], _SEGMENT_TYPES)

        for batch in batches:
            numbers = iter(batch.column(0).to_pylist())
            for group in in_groups(batch.column(1)):
                for found in encoder(tokenizer).encode(group):
                    ids += [found, end]
                    doc_ids.append(next(numbers))
                    lengths.append(len(found) // 4 + 1)
                    size += lengths[-1]
                    if size >= segment_ids:
                        yield stored()
                        start += size
                        ids, doc_ids, lengths, size = [], [], [], 0
        if doc_ids:
            yield stored()

    # The last key spreads equal rows over tasks; which of them comes first makes no difference.
    order = ["doc_id", "_text", "_row"]
    docs.select("doc_id", "text", F.xxhash64("text").alias("_text"),
                F.monotonically_increasing_id().alias("_row")) \
        .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text") \
        .mapInArrow(segments, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, ids`` of every stored document.

    ``start`` is the number of ids stored before the document, ``ids`` its ids
    as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.schema(SEGMENT).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["planes"], row["plane_ends"])
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                starts = ends - row["lengths"]
                parts = [ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(parts), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["part_start"]),
                    pa.array(row["lengths"], pa.int64()),
                    pa.array(map(crc32, parts), pa.int64()), pa.array(parts, pa.binary())],
                    ["part", "doc_id", "_start", "n_tokens", "ids_crc32", "ids"])

    found = stored.mapInArrow(documents, "part int, doc_id bigint, _start bigint, n_tokens bigint, "
                                         "ids_crc32 bigint, ids binary")
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    parts = stored.groupBy("part").agg(F.max(F.col("part_start") + total).alias("_ids"))
    before = parts.select("part", (F.sum("_ids").over(Window.orderBy("part")) - F.col("_ids"))
                          .alias("_before"))
    return found.join(before, "part").select(
        "doc_id", (F.col("_before") + F.col("_start")).alias("start"), "n_tokens", "ids_crc32",
        "ids")
