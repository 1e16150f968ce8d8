"""Scores text quality with a generalised additive model with pairwise interactions.

Every feature has a table with one value per bin, and so have a few pairs of features.
Boosting goes round the features: each in turn gets a shallow tree on itself alone,
whose leaves are added to its table; then the pairs do.  A score is the sum of the
values in a text's bins, so each feature's share in it can be read off its table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import distinct_words, pieces, split_words, text_bytes
from tessera.session import cut_lineage, ship_package

FEATURES = ("log_words", "letters_per_word", "capitals", "marks", "symbols", "digits", "other_bytes",
            "repeated_next", "distinct_words", "log_words_per_line", "words_ending_in_symbol")

#: Bound of the training sample, in labelled texts.
TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS, ROUNDS, PAIR_ROUNDS, RATE, LEAF_ROWS = 32, 8, 6, 120, 60, 0.15, 10

_KINDS = np.zeros(256, np.uint8)
_KINDS[ord("A"):ord("Z") + 1] = 1
_KINDS[[ord(c) for c in ".,;:'\"()?-"]] = 2
_KINDS[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = 3
_KINDS[ord("0"):ord("9") + 1] = 4
_KINDS[128:] = 5


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; an empty text has zeros."""
    words = split_words(texts)
    data, bounds = text_bytes(texts)
    n_words, sizes = np.diff(words.first), np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), n_words)
    kinds = _KINDS[data]
    per_text = lambda flags, edges: np.diff(np.append(0, np.cumsum(flags))[edges])
    share = lambda n, of: n / np.maximum(of, 1)
    codes, values = distinct_words(words)
    same = np.zeros(len(codes), dtype=bool)
    same[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    different = np.bincount(np.unique(owner * max(len(values), 1) + codes) // max(len(values), 1), minlength=len(sizes))
    columns = [np.log1p(n_words), share(per_text(words.ends - words.starts, words.first), n_words),
               *(share(per_text(kinds == k, bounds), sizes) for k in range(1, 6)),
               share(per_text(same, words.first), n_words), share(different, n_words),
               np.log1p(n_words / (per_text(data == 10, bounds) + 1)), share(per_text(kinds[words.ends - 1] == 3, words.first), n_words)]
    return np.stack(columns, axis=1).astype(np.float64)


class AdditiveModel(NamedTuple):
    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]


def bins(edges: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, column, "right") for e, column in zip(edges, x.T)], axis=1) if len(x) else np.zeros(x.shape, np.int64)


def best_cut(slope: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of neighbouring bins in two, or (0, 0)."""
    a, b, n = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1], np.cumsum(rows)[:-1]
    gain = a ** 2 / (b + 1) + (slope.sum() - a) ** 2 / (weight.sum() - b + 1) - slope.sum() ** 2 / (weight.sum() + 1)
    gain[(n < LEAF_ROWS) | (rows.sum() - n < LEAF_ROWS)] = 0
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) and gain.max() > 0 else (0.0, 0)


def shallow_tree(slope: np.ndarray, weight: np.ndarray, rows: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf value of every bin after up to ``depth`` levels of cuts."""
    _, cut = best_cut(slope, weight, rows) if depth else (0.0, 0)
    if not cut:
        return np.full(len(slope), slope.sum() / (weight.sum() + 1))
    return np.concatenate([shallow_tree(slope[s], weight[s], rows[s], depth - 1) for s in (slice(cut), slice(cut, None))])


def pair_tree(slope: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values when the first feature is cut once and each side by the second."""
    best = (0.0, np.zeros(slope.shape))
    for cut in range(1, len(slope)):
        gain, value = 0.0, np.empty(slope.shape)
        for side in (slice(cut), slice(cut, None)):
            sums = [m[side].sum(0) for m in (slope, weight, rows)]
            value[side] = shallow_tree(*sums, depth=1)
            gain += best_cut(*sums)[0]
        best = max(best, (gain, value), key=lambda x: x[0])
    return best


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boosts a model for labels 0 and 1."""
    cut = lambda n: [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) for c in x.T]
    edges, pair_edges = cut(BINS), cut(PAIR_BINS)
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], pair_edges, [], [])
    own, paired, score = bins(edges, x), bins(pair_edges, x), np.full(len(y), model.intercept)

    def sums(cell: np.ndarray, n: int) -> list[np.ndarray]:
        p = 1 / (1 + np.exp(-score))
        return [np.bincount(cell, v, n) for v in (y - p, p * (1 - p), None)]

    for _ in range(ROUNDS):
        for k, values in enumerate(model.tables):
            step = RATE * shallow_tree(*sums(own[:, k], len(values)))
            values += step
            score += step[own[:, k]]
    side = [len(e) + 1 for e in pair_edges]
    grid = lambda a, b: [m.reshape(side[a], side[b]) for m in sums(paired[:, a] * side[b] + paired[:, b], side[a] * side[b])]
    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -pair_tree(*grid(*p))[0])
    model.pairs.extend(ranked[:PAIRS])
    model.pair_tables.extend(np.zeros((side[a], side[b])) for a, b in model.pairs)
    for _ in range(PAIR_ROUNDS):
        for (a, b), values in zip(model.pairs, model.pair_tables):
            step = RATE * pair_tree(*grid(a, b))[1]
            values += step
            score += step[paired[:, a], paired[:, b]]
    return model


def predict(model: AdditiveModel, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 per row of features."""
    own, paired = bins(model.edges, x), bins(model.pair_edges, x)
    score = np.full(len(x), model.intercept)
    for k, values in enumerate(model.tables):
        score += values[own[:, k]]
    for (a, b), values in zip(model.pairs, model.pair_tables):
        score += values[paired[:, a], paired[:, b]]
    return 1 / (1 + np.exp(-score))


def describe_texts(documents: DataFrame, text_col: str = "text", out_col: str = "features") -> DataFrame:
    """Replaces the text by its FEATURES, an array of double; null counts as empty."""
    ship_package(documents.sparkSession)
    kept = [f for f in documents.schema.fields if f.name not in (text_col, out_col)]
    names = [f.name for f in kept]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_col):
            x = text_features(piece.column(text_col))
            column = pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([*map(piece.column, names), column], names=[*names, out_col])

    return documents.mapInArrow(describe, T.StructType([*kept, T.StructField(out_col, T.ArrayType(T.DoubleType()))]))


def learn_quality(described: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> AdditiveModel:
    """A model fitted on a sample of at most about TRAINING_ROWS labelled rows.

    Rows without a label of 0 or 1 are left out.  Without any label every score is a half.
    """
    known = described.join(labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("__label")), id_col)
    share = TRAINING_ROWS / max(known.count(), 1)
    drawn = F.pmod(F.xxhash64(id_col, F.lit("quality")), F.lit(1 << 40)) / float(1 << 40)
    rows = sorted(known.where(drawn < share).select(id_col, "__label", "features").limit(2 * TRAINING_ROWS).collect())
    return fit(np.array([r[2] for r in rows]).reshape(-1, len(FEATURES)), np.array([r[1] for r in rows], np.float64)) if rows else \
        AdditiveModel(0.0, [np.zeros(0)] * len(FEATURES), [np.zeros(1)] * len(FEATURES), [np.zeros(0)] * len(FEATURES), [], [])


def score_quality(described: DataFrame, model: AdditiveModel) -> DataFrame:
    """Replaces ``features`` by ``score``, the probability of label 1."""
    kept = [f for f in described.schema.fields if f.name not in ("features", "score")]
    names = [f.name for f in kept]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("features").flatten()).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(predict(model, x))], names=[*names, "score"])

    return described.mapInArrow(score, T.StructType([*kept, T.StructField("score", T.DoubleType())]))


def checkpointed_features(documents: DataFrame) -> DataFrame:
    """Features of (doc_id, text) rows, computed once for both learning and scoring."""
    return cut_lineage(describe_texts(documents))
