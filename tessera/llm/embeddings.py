"""Links embeddings whose cosine similarity reaches a threshold.

A filter is a direction; a vector is in every filter whose direction it is close enough
to, and similar vectors share filters.  Directions are products of random codes: after a
random rotation a vector is cut in two halves, each half is compared with a small code,
and a direction pairs one code word of each.  So a vector finds all its filters among
the many directions from two short sorted lists.  Vectors that share a filter are
compared, and linked groups are then settled by exact cosines of all their pairs.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.grouping import candidate_groups, classes, count_links
from tessera.session import cut_lineage, ship_package

SIMILARITY = 0.93
#: Share of pairs at the threshold that must have a filter in common, over this many independent codes.
RECALL, CODES = 0.9995, 8
#: Vectors per direction of a code; more vectors get more directions.
VECTORS_PER_FILTER = 12
#: A pivot absorbs vectors within this cosine.
ABSORB = 0.985


class ProductCode:
    """Filters of unit vectors with ``size`` components; ``words`` code words in each half."""

    def __init__(self, size: int, words: int, seed: int):
        rng = np.random.default_rng(seed)
        half = (size + 1) // 2
        self.rotation = np.linalg.qr(rng.normal(size=(2 * half, 2 * half)))[0][:size]
        self.codes = rng.normal(size=(2, words, half))
        self.codes /= np.linalg.norm(self.codes, axis=2, keepdims=True)

    def filters(self, vectors: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (vector, filter) of every vector and each filter whose direction it reaches by ``least``."""
        left, right = np.split(vectors @ self.rotation, 2, axis=1)
        left, right = left @ self.codes[0].T, right @ self.codes[1].T
        words = left.shape[1]
        order = np.argsort(-right, axis=1)
        falling = -np.take_along_axis(right, order, axis=1)
        counts = np.stack([np.searchsorted(f, l - least, "right") for f, l in zip(falling, left)])
        flat = counts.ravel()
        cell = np.repeat(np.arange(flat.size), flat)
        nth = np.arange(len(cell)) - np.repeat(np.cumsum(flat) - flat, flat)
        vector = cell // words
        return vector, cell % words * words + order[vector, nth]


@functools.lru_cache(maxsize=64)
def codes_for(size: int, words: int, similarity: float) -> tuple[list[ProductCode], float]:
    """Codes for vectors of ``size`` components, and how far a vector must reach a direction.

    The reach is measured on random pairs at the threshold: as a code rotates vectors at
    random first, any pair of that similarity shares a filter as often as these do.
    """
    codes, rng = [ProductCode(size, words, seed) for seed in range(CODES)], np.random.default_rng(1)
    if size == 1:
        return codes, -math.inf
    one, other = (unit(rng.normal(size=(2000, size))) for _ in range(2))
    other = unit(other - (one * other).sum(1, keepdims=True) * one)
    other = similarity * one + math.sqrt(1 - similarity ** 2) * other
    wanted, low, high = 1 - (1 - RECALL) ** (1 / CODES), 0.0, 2.0
    for _ in range(12):
        least, shared = (low + high) / 2, 0.0
        for code in codes[:2]:
            (a, f), (b, g) = (code.filters(v, least) for v in (one, other))
            shared += len(np.unique(np.intersect1d(a * words ** 2 + f, b * words ** 2 + g) // words ** 2)) / 4000
        low, high = (least, high) if shared >= wanted else (low, least)
    return codes, low


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def unit_rows(rows: list[bytes], kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1)


def similar_embeddings(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                       similarity: float = SIMILARITY) -> DataFrame:
    """One row per vector: its id, ``class_id`` (the smallest id reachable over links) and ``n_links``.

    Two vectors are linked when their labels are equal and not null and their cosine in
    double precision is at least ``similarity``.  Vectors that are null, empty or zero, or
    hold null or non-finite components, link with nothing, nor do vectors of different
    length.  Repeated rows count as vectors of their own; rows without an id are left out.
    """
    ship_package(embeddings.sparkSession)
    numbers = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    usable = (F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    source = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), numbers.alias("vector")).where("id is not null")
    rows = cut_lineage(source.withColumn("node", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "vector"))))
    nodes = rows.where("node is not null").groupBy("node").agg(F.min(F.struct("id", F.xxhash64("label", F.size("vector")).alias("kind"), "vector")).alias("one"), F.count("*").alias("copies"))

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content = []
            for v in batch.column("vector").to_pylist():
                v = np.array(v)
                v = v / np.abs(v).max()  # so that squares neither overflow nor vanish
                content.append((v / np.linalg.norm(v)).tobytes())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "node", "copies", "kind")), pa.array(content, pa.binary())],
                                             names=["id", "node", "copies", "kind", "content"])

    nodes = cut_lineage(nodes.select("node", "copies", "one.*").mapInArrow(scale, "id long, node long, copies long, kind long, content binary"))
    words = max(16, math.ceil(math.sqrt(nodes.count() / VECTORS_PER_FILTER)))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                piece = batch.slice(at, 500)
                sizes = pc.binary_length(piece.column("content")).to_numpy() // 8
                for size in np.unique(sizes).tolist():
                    where = np.flatnonzero(sizes == size)
                    vectors = unit_rows(piece.column("content").take(pa.array(where)).to_pylist())
                    short = pa.array([v.tobytes() for v in vectors.astype(np.float32)], pa.binary())
                    codes, least = codes_for(size, words, similarity)
                    for k, code in enumerate(codes):
                        vector, found = code.filters(vectors, least)
                        yield pa.RecordBatch.from_arrays(
                            [*(piece.column(c).take(pa.array(where[vector])) for c in ("node", "kind")), pa.array(found * CODES + k), short.take(pa.array(vector))],
                            names=["node", "kind", "filter", "content"])

    meetings = nodes.select("node", "kind", "content").mapInArrow(spread, "node long, kind long, filter long, content binary") \
        .withColumn("path", F.xxhash64("kind", "filter"))
    # Whatever is similar to an absorbed vector is within the sum of both angles of its pivot.
    link = math.cos(math.acos(similarity) + math.acos(ABSORB)) - 1e-5  # these vectors are in single precision
    groups = candidate_groups(meetings, lambda rows: unit_rows(rows, np.float32), lambda a, b: (a * b).sum(1), ABSORB, link)

    def linked(rows: list[bytes]) -> np.ndarray:
        vectors = unit_rows(rows)
        return vectors @ vectors.T >= similarity

    found = count_links(groups.join(nodes.select("node", "copies", "content"), "node"), linked)
    return classes(rows, nodes, found).withColumnRenamed("id", id_col)
