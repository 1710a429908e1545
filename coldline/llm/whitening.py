"""Whitening of embeddings from exact sums of products, counted on packed bits.

Every entry becomes a whole number of 1/256ths. Inside a task, the numbers are shifted to
start at 0, their bits are packed across rows into 64-bit words, and the products of two
dimensions are summed by counting the ones that two such bit planes share, weighted by the
planes' powers of two. These sums are whole numbers, so neither the order of the rows nor
their spread over tasks changes the components. Only one number per pair of dimensions
reaches Spark's driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE = 256
COMPONENTS = 4
#: Rows whose bits are packed together; a block's bit planes stay within the processor's cache.
BLOCK_ROWS = 4096
#: Entries of this size or more are not taken; sums of products then fit 38 digits for 10**11 vectors.
LARGEST_ENTRY = float(1 << 36)


def whole_numbers(embeddings: DataFrame) -> DataFrame:
    """Add ``x``, the entries in whole 1/256ths rounded down; drops rows without a usable vector.

    A vector is unusable if it is null or empty, or holds a null, infinite or NaN entry, or
    one of :data:`LARGEST_ENTRY` or more, far beyond what an embedding holds.
    """
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda c: F.coalesce(
        F.abs(c.cast("double")) < F.lit(LARGEST_ENTRY), F.lit(False)))
    return (embeddings.where(F.coalesce(usable, F.lit(False)))
            .withColumn("x", F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long"))))


def bit_planes(shifted: np.ndarray, bits: int) -> np.ndarray:
    """The bits of non-negative numbers (rows by dimensions), packed across rows into words.

    One row per (dimension, bit), the lowest bit first.
    """
    rows, dimensions = shifted.shape
    padded = np.zeros((dimensions, -(-rows // 64) * 64), np.uint64)
    padded[:, :rows] = shifted.T
    planes = (padded[:, None, :] >> np.arange(bits, dtype=np.uint64)[None, :, None]) & np.uint64(1)
    return np.packbits(planes.astype(np.uint8), axis=2).view(np.uint64).reshape(dimensions * bits, -1)


def shared_ones(planes: np.ndarray) -> np.ndarray:
    """How many ones each two bit planes have in common."""
    counts = np.empty((len(planes), len(planes)), np.int64)
    for i, plane in enumerate(planes):
        counts[i, i:] = np.bitwise_count(planes[i:] & plane).sum(axis=1, dtype=np.int64)
        counts[i:, i] = counts[i, i:]
    return counts


def block_products(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums per dimension and sums of products per pair of dimensions, as Python integers."""
    low = block.min(axis=0)
    shifted = (block - low).astype(np.uint64)
    bits = max(1, int(shifted.max()).bit_length())
    dimensions = block.shape[1]
    ones = shared_ones(bit_planes(shifted, bits)).reshape(dimensions, bits, dimensions, bits).astype(object)
    power = np.array([1 << b for b in range(bits)], object)
    products = (ones * power[None, :, None, None] * power[None, None, None, :]).sum(axis=(1, 3))
    totals = shifted.sum(axis=0).astype(object)
    low, rows = low.astype(object), len(block)
    return totals + rows * low, (products + np.outer(low, totals) + np.outer(totals, low)
                                 + rows * np.outer(low, low))


def scatter(vectors: DataFrame) -> DataFrame:
    """Sums over all rows of ``x`` by pair of dimensions ``i`` <= ``j``.

    ``total`` is the sum of the products; ``i`` = -1 holds the plain sums of dimension ``j``
    and ``j`` = -1 the number of rows. Each task adds up its own blocks first.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, products = 0, 0, 0
        for batch in batches:
            x = _matrix(batch.column("x"))
            for start in range(0, len(x), BLOCK_ROWS):
                s, p = block_products(x[start:start + BLOCK_ROWS])
                sums, products = sums + s, products + p
            count += len(x)
        if count:
            i, j = np.triu_indices(len(sums))
            yield pa.RecordBatch.from_pydict({
                "i": pa.array([-1, *[-1] * len(sums), *i], pa.int32()),
                "j": pa.array([-1, *range(len(sums)), *j], pa.int32()),
                "total": pa.array([str(v) for v in (count, *sums, *products[i, j])])})

    parts = vectors.select("x").mapInArrow(add_up, "i int, j int, total string")
    return parts.groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))


def _matrix(column: pa.Array) -> np.ndarray:
    entries = column.flatten().to_numpy(zero_copy_only=False)
    return entries.reshape(len(column), len(entries) // max(1, len(column)))


@dataclass(frozen=True)
class Whitener:
    """Components of the fitted vectors; whole numbers stay exact until they are projected."""

    n: int
    sums: list[int]
    projection: np.ndarray
    explained: list[float]
    identity_error: float

    @staticmethod
    def fit(n: int, sums: list[int], products: list[list[int]], components: int = COMPONENTS) -> Whitener:
        """Components by falling variance; one without any variance projects everything to 0."""
        centred = [[n * p - a * b for p, b in zip(row, sums)] for row, a in zip(products, sums)]
        covariance = np.array([[v / (n * n) for v in row] for row in centred], float)
        values, vectors = np.linalg.eigh(covariance)
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        trace = float(np.trace(covariance))
        varied = values > max(trace, 0.0) * len(sums) * np.finfo(float).eps
        values = np.where(varied, values, 0.0)
        projection = vectors * np.where(varied, 1 / np.sqrt(np.where(varied, values, 1.0)), 0.0)
        got = projection.T @ covariance @ projection - np.diag(varied.astype(float))
        return Whitener(n, sums, projection, [float(v / trace) if trace > 0 else 0.0 for v in values],
                        float(np.abs(got).max(initial=0.0)))

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exact: as 64-bit integers if all their squares add up within 63 bits."""
        reach = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums))
        if reach * reach * len(self.sums) < 1 << 63:
            return self.n * x - np.array(self.sums, np.int64)
        return self.n * x.astype(object) - np.array(self.sums, object)


def fit_whitener(spark: SparkSession, vectors: DataFrame, components: int = COMPONENTS) -> Whitener | None:
    """Fit on the distinct vectors of ``x``; nothing to fit gives None.

    The driver receives one number per pair of dimensions.
    """
    found = {(r.i, r.j): int(r.total) for r in scatter(vectors.select("x").distinct()).collect()}
    if not found:
        return None
    dimensions = 1 + max(j for _, j in found)
    return Whitener.fit(found[-1, -1], [found[-1, j] for j in range(dimensions)],
                        [[found[min(i, j), max(i, j)] for j in range(dimensions)] for i in range(dimensions)],
                        components)


WHITENED = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
            "identity_error double")


def whiten_embeddings(spark: SparkSession, embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each embedding on the leading components of all, scaled to unit variance there.

    One row per usable embedding (see :func:`whole_numbers`) and ``component`` from 1, of
    which there are at most as many as dimensions. ``n`` is the number of distinct vectors,
    ``deviation`` the squared distance from their mean times n squared (null if it exceeds
    a BIGINT), ``explained`` the component's share of the variance, and ``identity_error``
    how far the covariance of the results is from the identity. Repeated rows and ids stay;
    without variance, ``whitened`` is 0. Vectors must be equally long; where they are not,
    only those of the most frequent length (the longest, if several are) count as usable.
    """
    usable = whole_numbers(embeddings.select("vec_id", "embedding"))
    lengths = usable.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return spark.createDataFrame([], WHITENED)
    usable = usable.where(F.size("x") == lengths["length"]).select("vec_id", "x")
    whitener = fit_whitener(spark, usable, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shown = len(whitener.explained)
        for batch in batches:
            deviations = whitener.deviations(_matrix(batch.column("x")))
            squares = (deviations * deviations).sum(axis=1)
            whitened = (deviations / whitener.n).astype(float) @ whitener.projection
            rows = len(squares)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), shown))),
                pa.array(np.tile(np.arange(1, shown + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * shown, whitener.n)),
                pa.array([int(s) if s < 1 << 63 else None for s in squares for _ in range(shown)], pa.int64()),
                pa.array(whitened.ravel()), pa.array(np.tile(whitener.explained, rows)),
                pa.array(np.full(rows * shown, whitener.identity_error))],
                [column.split()[0] for column in WHITENED.split(", ")])

    return usable.mapInArrow(project, WHITENED)


def corpus_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten the embeddings of a tables folder."""
    embeddings = spark.read.schema("vec_id bigint, embedding array<float>, label int").parquet(
        os.path.join(tables_dir, "embeddings.parquet"))
    return whiten_embeddings(spark, embeddings)
