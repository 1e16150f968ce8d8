"""Joins documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Documents with the same set are one node.  Candidates come from chosen paths: a run
samples a few min-hash functions, and sets that share the sampled token continue on the
same path.  Paths with many sets are split again by further sampled tokens, the others
are compared by brute force.  A pair keeps meeting on a path with a known probability,
and runs are repeated until the target recall is reached.

On a path, sets are compared with pivots by a short sketch.  A set very like a pivot is
absorbed, one that could be similar to an absorbed set is linked; so a group of
thousands of near copies costs one comparison each, and no pair is lost.  Linked sets
form groups, and only inside these are all exact similarities computed, in blocks of
bounded size.  Per set only the number of its links and one edge are kept, never pairs.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.grouping import candidate_groups, classes, count_links
from tessera.llm.mixing import small_side
from tessera.llm.passages import row_key
from tessera.llm.words import mix, pieces, rolling_hashes, split_words, word_hashes
from tessera.session import cut_lineage, ship_package

SHINGLE_WORDS, SIMILARITY = 5, 0.8
TARGET_RECALL = 0.999
#: Tokens of a sketch, sets that a path may have before it is split, and how often it is split.
SKETCH, SMALL_BUCKET, DEPTH = 128, 200, 3
#: Sketch agreement at which a pivot absorbs a set, and at which a set is linked to a pivot.
ABSORB, LINK = 0.85, 0.4


def runs_needed(similarity: float, recall: float) -> int:
    """Runs until a pair at the threshold has met on a final path with probability ``recall``."""
    meets = 1.0
    for _ in range(DEPTH):
        meets = 1 - (1 - similarity * meets / (similarity * SKETCH)) ** SKETCH
    return math.ceil(math.log(1 - recall) / math.log(1 - meets))


def root_paths(similarity: float, recall: float) -> int:
    """How many min-hash functions all runs together sample for their first step."""
    rng = random.Random(5)
    return sum(rng.random() < 1 / (similarity * SKETCH) for _ in range(runs_needed(similarity, recall) * SKETCH))


def constants(seed: int, n: int) -> np.ndarray:
    return mix(np.arange(1, 2 * n + 1, dtype=np.uint64) + np.uint64(seed << 32)).reshape(n, 2) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in a row, and where each text's begin.

    A text of fewer than five words has one shingle, all its words; one without words has none.
    """
    words = split_words(texts)
    hashes, n_words = word_hashes(words), np.diff(words.first)
    owner = np.repeat(np.arange(len(n_words)), n_words)
    spans = rolling_hashes(hashes, SHINGLE_WORDS)
    whole = owner[:len(spans)] == owner[len(hashes) - len(spans):] if len(spans) else np.zeros(0, dtype=bool)
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS))
    own = [rolling_hashes(hashes[words.first[i]:words.first[i + 1]], int(n_words[i]))[0] for i in short]
    value = np.concatenate([spans[whole], np.array(own, np.uint64)])
    owner = np.concatenate([owner[:len(spans)][whole], short])
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(len(n_words) + 1))


def least_hashes(values: np.ndarray, starts: np.ndarray, seeds: np.ndarray, kind: type) -> np.ndarray:
    """Min-hash of each set under each function; no set may be empty."""
    shifted = (values >> np.uint64(64 - 8 * np.dtype(kind).itemsize)).astype(kind)
    return np.stack([np.minimum.reduceat((shifted ^ kind(a >> np.uint64(17) & np.uint64(0xFFFFFFFF))) * kind(b & np.uint64(0xFFFFFFFF)), starts)
                     for a, b in seeds], axis=1)


def set_ids(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set."""
    data = values.tobytes()
    return np.array([xxhash.xxh3_64_intdigest(data[a * 8:b * 8]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())], np.uint64).view(np.int64)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    shared = values[counts > 1]  # what one set alone has is in no intersection
    sizes, total = [len(s) for s in sets], np.zeros((len(sets), len(sets)), np.float32)
    row, flat = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    at = np.searchsorted(shared, flat)
    known = at < len(shared)
    known[known] = shared[at[known]] == flat[known]
    row, at = row[known], at[known]
    for low in range(0, len(shared), 4096):
        part = (at >= low) & (at < low + 4096)
        has = np.zeros((len(sets), min(4096, len(shared) - low)), np.float32)
        has[row[part], at[part] - low] = 1
        total += has @ has.T
    return total


def similar_sets(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets have at least that Jaccard similarity."""
    size, common = np.array([len(s) for s in sets], np.float64), overlaps(sets).astype(np.float64)
    return common >= similarity * (size[:, None] + size[None, :] - common) - 1e-9


_SETS = "id long, key long, node long, paths array<long>, content binary"


def chosen_paths(sets: DataFrame, similarity: float) -> DataFrame:
    """(node, path) for every final path on which a set meets others, from sets (node, paths, content)."""
    open_, final = sets.select("node", F.explode("paths").alias("path")), None
    for depth in range(1, DEPTH + 1):
        sizes = open_.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        open_ = cut_lineage(open_.join(sizes, "path"))
        done = (open_ if depth == DEPTH else open_.where(F.col("n") <= SMALL_BUCKET)).select("node", "path")
        final = done if final is None else final.unionByName(done)
        large = open_.where(F.col("n") > SMALL_BUCKET)
        if depth == DEPTH or large.isEmpty():
            return final
        # The path itself decides which tokens it samples next, so equal paths split alike.
        chance = int((1 << 30) / (similarity * SKETCH))
        steps = F.filter(F.sequence(F.lit(1), F.lit(SKETCH)), lambda i: F.pmod(F.xxhash64("path", i), F.lit(1 << 30)) < chance)
        open_ = (large.withColumn("step", F.explode(steps)).join(sets.select("node", "content"), "node")
                 .select("node", F.xxhash64("path", "step", F.expr("substring(content, step, 1)")).alias("path")))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> DataFrame:
    """One row per document: doc_id, ``class_id`` and ``n_links``.

    ``n_links`` is the number of other documents with a similarity of at least
    ``similarity``; ``class_id`` is the smallest doc_id reachable over such links, its own
    included.  Null and empty texts link with nothing.  Rows that share an id count as
    documents of their own.  Rows without an id are left out.
    """
    found = document_classes(documents, id_col, text_col, similarity, recall)
    return found.select(F.col("id.id").alias(id_col), F.col("class_id.id").alias("class_id"), "n_links")


def document_classes(documents: DataFrame, id_col: str, text_col: str, similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> DataFrame:
    """``near_duplicates`` with a struct (id, key) for each id, where key tells apart texts that share an id."""
    ship_package(documents.sparkSession)
    source = documents.select(F.col(id_col).cast("long").alias("id"), row_key(F.col(text_col)).alias("key"),
                              F.col(text_col).alias("text")).where("id is not null")
    roots, seeds = constants(1, root_paths(similarity, recall)), constants(2, SKETCH)
    names = ["id", "key", "node", "paths", "content"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            values, bounds = shingle_sets(piece.column("text"))
            full, nodes = np.diff(bounds) > 0, set_ids(values, bounds)
            none = pa.nulls(int((~full).sum()))
            if len(none):
                yield pa.RecordBatch.from_arrays([*(piece.column(c).filter(pa.array(~full)) for c in ("id", "key")), none.cast(pa.int64()),
                                                  none.cast(pa.list_(pa.int64())), none.cast(pa.binary())], names=names)
            if full.any():
                starts = bounds[:-1][full]
                paths = mix(least_hashes(values, starts, roots, np.uint64) + roots[:, 0]).view(np.int64)
                sketch = least_hashes(values, starts, seeds, np.uint32).astype(np.uint8)
                n = paths.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*(piece.column(c).filter(pa.array(full)) for c in ("id", "key")), pa.array(nodes[full]),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, len(starts) * n + 1, n, dtype=np.int32)), pa.array(paths.ravel())),
                     pa.array([row.tobytes() for row in sketch], pa.binary())], names=names)

    described = cut_lineage(source.mapInArrow(describe, _SETS))
    sets = cut_lineage(described.where("node is not null").groupBy("node")
                       .agg(F.min(F.struct("id", "key", "content", "paths")).alias("one"), F.count("*").alias("copies")).select("node", "copies", "one.*"))
    meetings = chosen_paths(sets, similarity).join(sets.select("node", "content"), "node")
    groups = candidate_groups(meetings, lambda rows: np.frombuffer(b"".join(rows), np.uint8).reshape(-1, SKETCH),
                              lambda a, b: (a == b).mean(1), ABSORB, LINK)
    wanted = source.drop("key").join(groups.join(sets.select("node", "copies", "id"), "node"), "id")
    kept = ["component", "blocks", "block", "node", "copies"]

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            values, bounds = shingle_sets(piece.column("text"))
            same = pa.array(set_ids(values, bounds) == piece.column("node").to_numpy())  # another text may have the same id
            data = values.tobytes()
            content = pa.array([data[a * 8:b * 8] for a, b in zip(bounds.tolist(), bounds[1:].tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([*(piece.column(c).filter(same) for c in kept), content.filter(same)], names=[*kept, "content"])

    members = wanted.mapInArrow(shingle, "component long, blocks int, block int, node long, copies long, content binary")
    found = count_links(members, lambda rows: similar_sets([np.frombuffer(r, np.uint64) for r in rows], similarity))
    document = F.struct("id", "key").alias("id")
    return classes(described.select(document, "node"), sets.select("node", "copies", document), found)


def without_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The first document of every class; of equal rows with the same id, one.

    The first is the one with the smallest id, or one of those if several texts share it.
    Rows without an id stay.
    """
    known = cut_lineage(document_classes(documents, id_col, text_col))
    dropped = known.where("id != class_id").select(F.col("id.id").alias(id_col), F.col("id.key").alias("__key"))
    left = documents.withColumn("__key", row_key(F.col(text_col))).join(small_side(dropped.distinct()), [id_col, "__key"], "left_anti").select(*documents.columns)
    shared = known.groupBy(F.col("id.id").alias(id_col)).count().where("count > 1").select(id_col)
    if shared.isEmpty():
        return left
    return left.join(shared, id_col, "left_anti").unionByName(left.join(shared, id_col, "left_semi").dropDuplicates([id_col, text_col]))
