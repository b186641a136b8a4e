"""Whiten embeddings with an exact covariance, computed from bit planes.

Entries become integers.  In a block of vectors each dimension is cut into bit
planes, each plane packed over the rows into 64-bit words.  The sum of products
of two dimensions is the number of common ones of each pair of their planes,
weighted by the planes' powers of two.  Sums are therefore exact and do not
depend on how the rows are spread; the covariance is centred as whole numbers and
rounded once, before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipline.llm.common import durable, unused

SCALE, SHIFT = 1024, 100_000
BLOCK_ROWS = 8_192
# Scaled entries below this are exact as doubles and as long integers.
LARGEST = 2 ** 52


def usable_vectors(embeddings: DataFrame, column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Rows with entries that are all numbers: none null, infinite, NaN, or beyond 2**52 once scaled."""
    number = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST / scale, F.lit(False)))
    return embeddings.where((F.size(column) > 0) & F.coalesce(number, F.lit(False)))


def _whole(vectors: pa.Array, scale: int, shift: int) -> np.ndarray:
    """Entries as integers, one row for each vector."""
    entries = vectors.flatten().to_numpy(False).astype(np.float64)
    return (np.floor(entries * scale).astype(np.int64) + shift).reshape(len(vectors), -1)


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of the products of every two columns of non-negative integers."""
    n, dims = rows.shape
    bits = max(int(rows.max()).bit_length(), 1)
    packed = np.stack([np.packbits((rows.T >> b & 1).astype(bool), axis=1) for b in range(bits)], axis=1)
    packed = packed.reshape(dims * bits, -1)
    packed = np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view(np.uint64)
    common = np.zeros((dims * bits, dims * bits), np.int64)
    for k, plane in enumerate(packed):
        common[k, k:] = np.bitwise_count(plane & packed[k:]).sum(axis=1, dtype=np.int64)
    common = np.maximum(common, common.T).reshape(dims, bits, dims, bits)
    # Weighted sums stay below 2**62 for up to 24 planes; more need Python's integers.
    weights = 2 ** np.arange(bits, dtype=np.int64) if bits <= 24 else np.array([1 << b for b in range(bits)], object)
    return ((common * weights).sum(axis=3) * weights[:, None]).sum(axis=1)


@dataclass
class Whitening:
    """The fitted rotation and scaling, and the exact figures that it came from."""

    n: int
    sums: list[int]
    trace: float
    variances: np.ndarray
    components: np.ndarray
    scale: int = SCALE
    shift: int = SHIFT

    def apply(self, vectors: pa.Array) -> tuple[np.ndarray, list[int]]:
        """Whitened vectors, and each one's squared distance from the mean times ``n`` squared."""
        rows = _whole(vectors, self.scale, self.shift)
        if self.n * int(np.abs(rows).max(initial=0)) >= 2 ** 62:
            rows = rows.astype(object)
        centred = rows * self.n - np.array(self.sums, rows.dtype)
        if int(np.abs(centred).max(initial=0)) ** 2 * len(self.sums) >= 2 ** 63:
            centred = centred.astype(object)
        whitened = centred.astype(np.float64) @ self.components / (self.n * np.sqrt(self.variances))
        return whitened, (centred * centred).sum(axis=1).tolist()


def fit_whitening(vectors: DataFrame, dims: int, components: int, column: str = "embedding",
                  scale: int = SCALE, shift: int = SHIFT) -> Whitening:
    """Fit on all ``vectors``, which are usable and have ``dims`` entries.

    Each task sums its blocks, so one row for each pair of dimensions and task is
    shuffled, and one for each pair reaches the driver.  Components without any
    variance, to double precision, are left out.
    """
    pairs = list(combinations_with_replacement(range(dims + 1), 2))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1), object)  # count, sums and sums of products
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                rows = _whole(batch.column(0).slice(at, BLOCK_ROWS), scale, shift)
                low = rows.min(axis=0)
                products = cross_products(rows - low)
                low, above, n = low.astype(object), (rows - low).sum(axis=0).astype(object), len(rows)
                total[0, 0] += n
                total[0, 1:] += above + n * low
                total[1:, 1:] += products + np.outer(low, above) + np.outer(above, low) + n * np.outer(low, low)
        if total[0, 0]:
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in pairs], pa.int32()), pa.array([j for _, j in pairs], pa.int32()),
                 pa.array([str(total[i, j]) for i, j in pairs])], ["i", "j", "total"])

    found = vectors.select(column).mapInArrow(sums, "i int, j int, total string") \
        .groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    total = {(r["i"], r["j"]): int(r["total"]) for r in found}
    n = total.get((0, 0), 0)
    s = [total.get((0, k + 1), 0) for k in range(dims)]
    covariance = np.zeros((dims, dims))
    for i, j in pairs:
        if i and n:
            covariance[i - 1, j - 1] = covariance[j - 1, i - 1] = \
                (n * total[i, j] - s[i - 1] * s[j - 1]) / (n * n)
    variances, axes = np.linalg.eigh(covariance) if dims else (np.zeros(0), np.zeros((0, 0)))
    best = [k for k in range(dims)[::-1][:components] if variances[k] > variances[-1] * dims * 1e-15]
    return Whitening(n, s, float(np.trace(covariance)), variances[best], axes[:, best], scale, shift)


def whiten(embeddings: DataFrame, components: int = 8, column: str = "embedding", scale: int = SCALE,
           shift: int = SHIFT) -> tuple[DataFrame, Whitening, float]:
    """Whiten every usable vector; also give the fit and the largest error of the result's covariance.

    The rows keep their columns and gain ``whitened``, an array of doubles, and
    ``deviation``, the exact squared distance from the mean times ``n`` squared.
    Vectors that :func:`usable_vectors` drops, and those of another length than the
    most frequent one, have no row.  Repeated rows each count.  No vectors give no rows.
    """
    usable = usable_vectors(embeddings, column, scale)
    lengths = usable.groupBy(F.size(column).alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = lengths["dims"] if lengths else 0
    usable = usable.where(F.size(column) == dims)
    fit = fit_whitening(usable, dims, components, column, scale, shift)

    def apply(vectors: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in vectors:
            whitened, deviation = fit.apply(part)
            ends = np.arange(len(part) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(ends, whitened.ravel()), pa.array([str(d) for d in deviation], pa.string())],
                ["whitened", "deviation"])

    found = unused(embeddings, "found")
    rows = durable(usable.withColumn(found, F.arrow_udf(apply, "whitened array<double>, deviation string")(column))
                   .select(*[c for c in embeddings.columns if c.lower() not in ("whitened", "deviation")],
                           f"{found}.whitened", F.col(f"{found}.deviation").cast("decimal(38,0)").alias("deviation")))
    return rows, fit, identity_error(rows, len(fit.variances))


def identity_error(rows: DataFrame, components: int) -> float:
    """Largest absolute entry of the covariance of ``whitened`` minus the identity."""
    pairs = list(combinations_with_replacement(range(components), 2))
    if not pairs:
        return 0.0
    found = rows.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]).alias(f"c{k}")
                       for k, (i, j) in enumerate(pairs)]).first()
    return max(abs(found[k] - (i == j)) for k, (i, j) in enumerate(pairs))
