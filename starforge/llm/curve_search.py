"""Nearest vectors by several shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along Hilbert curves, each
over another projection and shift. Spark deals the orders out by range, and each query is
compared with its neighbours on every curve. In many dimensions true neighbours can lie
far apart on all curves. So what the curves find serves as a bound: all other vectors
are compared in blocks, and only those within the bound go on. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.materialize import materialize

CURVES = 3
PROJECTED = 6
BITS = 10

# Neighbours on each side of a query along a curve.
REACH = 100

# Vectors and queries that one task compares.
ROWS = 1 << 14
QUERIES = 1 << 11

FOUND = "query_id bigint, vec_id bigint, score double"


def hilbert_keys(places: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of points with coordinates below 2 ** bits (Skilling, 2004)."""
    x = places.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    bit = top
    while bit > 1:
        low = bit - 1
        for i in range(len(x)):
            swap = np.where(x[i] & bit, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(x[i] & bit, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    bit = top
    while bit > 1:
        turned = np.where(x[-1] & bit, turned ^ (bit - 1), turned)
        bit >>= 1
    x ^= turned
    keys = np.zeros_like(x[0])
    for shift in reversed(range(bits)):
        for axis in x:
            keys = keys << 1 | (axis >> shift & 1)
    return keys


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _nearest(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, count: int,
             bound: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
    """The `count` nearest of `vectors` within `bound`; ties go to the smaller id."""
    distance = np.sqrt(((vectors - query) ** 2).sum(1))
    at = np.flatnonzero((ids != own) & (distance <= bound))
    at = at[np.lexsort((ids[at], distance[at]))]
    at = at[np.sort(np.unique(ids[at], return_index=True)[1])][:count]
    return ids[at], distance[at]


def _found(rows: list[tuple[int, np.ndarray, np.ndarray]]) -> dict[str, pa.Array]:
    queries = np.repeat([r[0] for r in rows], [len(r[1]) for r in rows]).astype(np.int64)
    ids, scores = (np.concatenate([r[i] for r in rows]) if rows else np.zeros(0) for i in (1, 2))
    return {"query_id": pa.array(queries), "vec_id": pa.array(ids.astype(np.int64)),
            "score": pa.array(scores, pa.float64())}


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding, as doubles, of rows with an id whose vector is finite and not zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
            .filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))


def along_curves(vectors: DataFrame, size: int, every: int, count: int) -> DataFrame:
    """For each query the nearest vectors among its neighbours on every curve."""
    chance = np.random.default_rng(5)
    frames = [np.linalg.qr(chance.normal(size=(size, min(PROJECTED, size))))[0] for _ in range(CURVES)]
    shifts = chance.random((CURVES, min(PROJECTED, size)))

    def order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("embedding"), size)
            points = points / np.linalg.norm(points, axis=1, keepdims=True)
            for curve, (frame, shift) in enumerate(zip(frames, shifts)):
                places = ((points @ frame + 1 + shift) / 3 * (1 << BITS)).astype(np.int64).clip(0, (1 << BITS) - 1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.full(len(points), curve), pa.int32()),
                     pa.array(hilbert_keys(places, BITS))], ["vec_id", "embedding", "curve", "key"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, points, curves = np.zeros(0, np.int64), np.zeros((0, size)), np.zeros(0, np.int64)
        for batch in batches:
            # Queries near the end of a batch are searched again with the next one.
            ids = np.concatenate([ids[-2 * REACH:], batch.column("vec_id").to_numpy()])
            points = np.concatenate([points[-2 * REACH:], _matrix(batch.column("embedding"), size)])
            curves = np.concatenate([curves[-2 * REACH:], batch.column("curve").to_numpy()])
            rows = []
            for at in np.flatnonzero(ids % every == 0):
                near = slice(max(0, at - REACH), at + REACH + 1)
                same = curves[near] == curves[at]
                rows.append((ids[at], *_nearest(points[at], ids[at], ids[near][same], points[near][same], count)))
            yield pa.RecordBatch.from_pydict(_found(rows))

    # The id parts equal vectors, so a range never has to hold all copies of one.
    return (vectors.mapInArrow(order, "vec_id bigint, embedding array<double>, curve int, key bigint")
            .repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id")
            .mapInArrow(search, FOUND))


def _best(found: DataFrame, count: int) -> DataFrame:
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= count))


def nearest_vectors(vectors: DataFrame, every: int, count: int) -> DataFrame:
    """The `count` nearest other vectors of each whose vec_id is divisible by `every`.

    Columns: query_id, rank (from 1), vec_id, score (Euclidean distance). Ties go to
    the smaller vec_id. Vectors that are null, zero, not finite or of an unusual length take
    no part. Rows that share a vec_id count as one vector, at its least distance.
    """
    usable = usable_vectors(vectors)
    sizes = (usable.groupBy(F.size("embedding").alias("size"))
             .agg(F.count("*").alias("rows"), F.count_if(F.col("vec_id") % every == 0).alias("queries"))
             .orderBy(F.desc("rows"), "size").first())
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    size, rows, queries = sizes
    usable = usable.filter(F.size("embedding") == size)
    close = materialize(_best(along_curves(usable, size, every, count), count), "curve_neighbours")
    bounds = close.filter(F.col("rank") == count).select(F.col("query_id").alias("_id"), F.col("score").alias("bound"))

    row_blocks, query_blocks = -(-rows // ROWS), max(1, -(-queries // QUERIES))

    def cells(frame: DataFrame, own: int, others: int, first: bool) -> DataFrame:
        """Each row once for every block of the other side."""
        mine, other = F.pmod(F.xxhash64("vec_id"), F.lit(own)), F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        dealt = frame.withColumn("_mine", mine).withColumn("_other", other)
        a, b = ("_mine", "_other") if first else ("_other", "_mine")
        return dealt.withColumn("cell", F.col(a) * query_blocks + F.col(b)).drop("_mine", "_other")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            ids, points = left.column("vec_id").to_numpy(), _matrix(left.column("embedding"), size)
            asked = _matrix(right.column("embedding"), size)
            squares = (points ** 2).sum(1)
            for own, query, bound in zip(right.column("vec_id").to_numpy(), asked, right.column("bound").to_numpy()):
                # A quick distance with some slack; the exact one decides.
                quick = squares - 2 * (points @ query) + query @ query
                near = np.flatnonzero(quick <= bound * bound + 1e-9 * (squares + query @ query))
                found.append((own, *_nearest(query, own, ids[near], points[near], count, bound)))
        return pa.table(_found(found))

    asked = (usable.filter(F.col("vec_id") % every == 0).join(bounds, F.col("vec_id") == F.col("_id"), "left")
             .select("vec_id", "embedding", F.coalesce("bound", F.lit(float("inf"))).alias("bound")))
    asked = materialize(asked, "queries")
    rest = (cells(usable, row_blocks, query_blocks, True).groupBy("cell")
            .cogroup(cells(asked, query_blocks, row_blocks, False).groupBy("cell")).applyInArrow(compare, FOUND))
    return _best(close.drop("rank").unionByName(rest), count).select("query_id", "rank", "vec_id", "score")
