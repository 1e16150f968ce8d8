"""K-means in whole numbers, with most distances skipped by a rotated lower bound.

Every vector is stored with its leading coordinates on the principal axes and the norm of
what those leave out.  For two points, the squared distance of the leading coordinates plus
the squared difference of the remaining norms never exceeds their squared distance, so a
centroid whose bound lies above the exact distance to another one is never looked at.  The
centroids that are left are compared in integers: results don't depend on rounding, on the
order of rows or on how they are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import new_run_dir, ship_package, write_table

#: The bound uses as many principal axes as hold this share of the vectors' variance.
VARIANCE = 0.9
#: Integer components must be smaller than this, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: Rows handled at once within a task.
BLOCK = 8192


def whole_vectors(column: pa.Array, size: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column that have ``size`` finite components, and floor(scale * component) of each."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == size)
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    usable = np.isfinite(values).all(1)  # a null component reads as NaN
    scaled = np.floor(values[usable] * scale)
    if scaled.size and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"scaled components must lie below {LARGEST} in size")
    return rows[usable], scaled.astype(np.int64)


class Rotation:
    """Principal axes of the vectors, from their summed components and products."""

    def __init__(self, count: int, sums: np.ndarray, products: np.ndarray, variance: float = VARIANCE):
        self.mean = sums / max(count, 1)
        spread = products / max(count, 1) - np.outer(self.mean, self.mean)
        along, axes = np.linalg.eigh(spread)
        held = np.cumsum(np.maximum(along[::-1], 0))
        self.axes = axes[:, ::-1][:, :int(np.searchsorted(held, variance * held[-1])) + 1]

    def apply(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates, and the norm of the rest."""
        centred = vectors - self.mean
        lead = centred @ self.axes
        return lead, np.sqrt(np.maximum((centred ** 2).sum(1) - (lead ** 2).sum(1), 0))


def nearest(vectors: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            rotated: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (the smallest on a tie) and the squared distance."""
    c_lead, c_rest = rotated
    size = (lead ** 2).sum(1)[:, None] + (c_lead ** 2).sum(1)
    bound = size - 2 * lead @ c_lead.T + (rest[:, None] - c_rest) ** 2
    first = bound.argmin(1)
    limit = ((vectors - centroids[first]) ** 2).sum(1)
    # The margin covers rounding: stored coordinates and norms are off by about 1e-7 of a vector's length.
    margin = 1e-6 * (size + rest[:, None] ** 2 + c_rest ** 2) + 1e-6
    row, candidate = np.nonzero(bound <= limit[:, None] + margin)
    exact = ((vectors[row] - centroids[candidate]) ** 2).sum(1)
    order = np.lexsort((candidate, exact, row))
    best = order[np.searchsorted(row[order], np.arange(len(vectors)))]
    return candidate[best], exact[best]


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Stored rows as matrices: the batch, its vectors, leading coordinates and remaining norms."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            matrix = lambda name, kind: np.frombuffer(b"".join(part.column(name).to_pylist()), kind)
            yield (part, matrix("vector", np.int32).reshape(-1, size).astype(np.int64),
                   matrix("lead", np.float32).reshape(part.num_rows, -1).astype(np.float64), part.column("rest").to_numpy())


def _summed(df: DataFrame, cells: Iterator, shape: tuple[int, ...]) -> np.ndarray:
    """Adds up arrays of one fixed shape that the tasks return as numbered cells."""
    total = np.zeros(int(np.prod(shape)), object)
    for row in df.mapInArrow(cells, "cell int, value long").groupBy("cell").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect():
        total[row.cell] = int(row.value)
    return total.reshape(shape)


def _cells(total: np.ndarray) -> pa.RecordBatch:
    used = np.flatnonzero(total)
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total.ravel()[used])], names=["cell", "value"])


def cluster_vectors(df: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: float = 256.0, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Assigns every vector to one of ``k`` centroids; returns the rows and the final centroids.

    A component x counts as the integer floor(``scale`` * x).  Rows whose vector is null, has
    another length than ``size`` or holds a null or non-finite component are left out.  The
    centroids start as the vectors with the smallest sha256 of ``"<seed>:<id>"`` and become,
    in each round, the floor of their vectors' mean; a centroid without vectors stays.  On
    equal distances the smaller number wins.  With fewer than ``k`` vectors there are as many
    centroids as vectors; repeated rows count each, and other columns are ignored.

    Returned rows: ``id_col``, ``cluster`` and ``distance`` (squared).  Components of 2**27
    and more after scaling are an error, as distances would not fit 64 bits.
    """
    spark = df.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "centroids")
    raw = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("embedding"))

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size), np.int64)
        count = 0
        for batch in batches:
            _, x = whole_vectors(batch.column("embedding"), size, 8.0)  # axes need no more precision
            count += len(x)
            total[0] += x.sum(0)
            total[1:] += (x.T.astype(np.float64) @ x).astype(np.int64)
        yield _cells(np.append(total.ravel(), count))

    totals = _summed(raw.select("embedding"), moments, ((size + 1) * size + 1,)).astype(np.float64)
    step = scale / 8.0
    sums = totals[:-1].reshape(size + 1, size)
    rotation = Rotation(int(totals[-1]), sums[0] * step, sums[1:] * step * step)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = whole_vectors(batch.column("embedding"), size, scale)
            lead, rest = rotation.apply(x)
            as_bytes = lambda m: pa.array([r.tobytes() for r in m], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), as_bytes(x.astype(np.int32)), as_bytes(lead.astype(np.float32)), pa.array(rest)],
                                             names=["id", "vector", "lead", "rest"])

    id_type = raw.schema["id"].dataType
    stored = T.StructType([T.StructField("id", id_type), T.StructField("vector", T.BinaryType()),
                           T.StructField("lead", T.BinaryType()), T.StructField("rest", T.DoubleType())])
    vectors = write_table(raw.mapInArrow(rotate, stored), f"{folder}/vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    start = vectors.select("vector", draw.alias("draw")).orderBy("draw", "vector").limit(k).collect()
    centroids = np.array([np.frombuffer(r["vector"], np.int32) for r in start], np.int64).reshape(-1, size)

    for _ in range(rounds if len(centroids) else 0):
        rotated = rotation.apply(centroids)

        def sums_by_cluster(batches: Iterator[pa.RecordBatch], centroids=centroids, rotated=rotated) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), size + 1), np.int64)
            for _, x, lead, rest in _blocks(batches, size):
                cluster, _ = nearest(x, lead, rest, centroids, rotated)
                np.add.at(total, cluster, np.column_stack([x, np.ones(len(x), np.int64)]))
            yield _cells(total)

        total = _summed(vectors.select("vector", "lead", "rest"), sums_by_cluster, (len(centroids), size + 1))
        centroids = np.array([[s // t[-1] for s in t[:-1]] if t[-1] else c for t, c in zip(total, centroids.tolist())], np.int64)

    rotated = rotation.apply(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x, lead, rest in _blocks(batches, size):
            cluster, distance = nearest(x, lead, rest, centroids, rotated)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             names=[id_col, "cluster", "distance"])

    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    return write_table(vectors.mapInArrow(assign, schema), f"{folder}/clusters"), centroids


def with_inertia(clustered: DataFrame) -> DataFrame:
    """Adds ``cluster_inertia`` and ``inertia``: the distances summed over the row's cluster and over all rows."""
    sums = clustered.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return clustered.join(F.broadcast(sums), "cluster")  # one row per centroid
