"""Predicts a text's language with a convolutional network over its bytes.

Filters of several widths slide over windows of 256 bytes, each keeps its largest value
in the window, and a softmax layer turns these into language probabilities.  The network
is trained here, in numpy, on windows of labelled texts.  A whole text is cut into
windows, and its probabilities are their mean, weighted by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import pieces, text_bytes
from tessera.session import cut_lineage, ship_package

WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 8

#: Windows drawn for each language to train on, and for all together; if there are many
#: languages they share the total, but each has one window at least.
WINDOWS_PER_LANGUAGE, ALL_WINDOWS = 1500, 300_000
#: Probabilities held at a time while texts are scored, which bounds memory with many languages.
CELLS = 1 << 20
EPOCHS, BATCH, RATE = 12, 64, 0.02

UNDETERMINED = "und"


class Network(NamedTuple):
    """``tables[w][j]`` holds, per byte and filter of width w, the weight of a byte in place j."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray


def padded(texts: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(t[:WINDOW].ljust(WINDOW, b"\0") for t in texts), np.uint8).reshape(-1, WINDOW)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train_network(texts: list[bytes], labels: list[str], seed: int = 7) -> Network:
    """Fits a network by Adam on one window per text."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    x, y = padded(texts), np.searchsorted(languages, labels)
    n_features = FILTERS * len(WIDTHS)
    weights = [rng.normal(0, 0.3, (w, 256, FILTERS)) for w in WIDTHS]
    weights += [np.zeros(n_features), rng.normal(0, 0.3, (n_features, len(languages))), np.zeros(len(languages))]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(x))
        for at in range(0, len(x), BATCH):
            part = order[at:at + BATCH]
            xb, rows = x[part], np.arange(len(part))[:, None]
            pooled, places = [], []
            for w, table in zip(WIDTHS, weights):
                values = sum(table[j][xb[:, j:WINDOW - w + 1 + j]] for j in range(w))
                places.append(values.argmax(1))
                pooled.append(values.max(1))
            raw = np.concatenate(pooled, 1) + weights[-3]
            active = np.maximum(raw, 0)
            error = softmax(active @ weights[-2] + weights[-1])
            error[np.arange(len(part)), y[part]] -= 1
            error /= len(part)
            back = (error @ weights[-2].T) * (raw > 0)
            slopes = []
            for k, (w, table) in enumerate(zip(WIDTHS, weights)):
                # Only the place of a filter's largest value gets a slope.
                slope, own = np.zeros_like(table), back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(w):
                    np.add.at(slope[j], (xb[rows, places[k] + j], np.arange(FILTERS)[None, :]), own)
                slopes.append(slope)
            slopes += [back.sum(0), active.T @ error, error.sum(0)]
            step += 1
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return Network(languages, weights[:len(WIDTHS)], *weights[len(WIDTHS):])


class Reader:
    """Applies a network; sums of table rows are kept per pair of bytes, which saves look-ups."""

    def __init__(self, network: Network):
        self.network = network
        two, three, four = (t.astype(np.float32) for t in network.tables)
        pair = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(-1, FILTERS)
        self.start = np.concatenate([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])], 1)
        self.third, self.last = three[2], pair(four[2], four[3])

    def features(self, windows: np.ndarray) -> np.ndarray:
        """Largest value of every filter in each window."""
        out = []
        for at in range(0, len(windows), 512):
            x = windows[at:at + 512].astype(np.int32)
            pairs = x[:, :-1] << 8 | x[:, 1:]
            values = self.start[pairs]
            values[:, :-1, FILTERS:2 * FILTERS] += self.third[x[:, 2:]]
            values[:, :-2, 2 * FILTERS:] += self.last[pairs[:, 2:]]
            out.append(np.concatenate([values[:, :, :FILTERS].max(1), values[:, :-1, FILTERS:2 * FILTERS].max(1), values[:, :-2, 2 * FILTERS:].max(1)], 1))
        return np.concatenate(out)

    def likeliest(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the place of the most probable language and its probability; 0 for an empty text."""
        sizes = np.diff(bounds)
        n_windows = -(-sizes // WINDOW)
        ends = np.cumsum(n_windows)
        first = ends - n_windows
        best, score = np.zeros(len(sizes), np.int64), np.zeros(len(sizes))
        if not len(data):
            return best, score
        windows = np.zeros(n_windows.sum() * WINDOW, np.uint8)
        windows[np.arange(len(data)) + np.repeat(first * WINDOW - bounds[:-1], sizes)] = data
        active = np.maximum(self.features(windows.reshape(-1, WINDOW)) + self.network.bias, 0)
        owner = np.repeat(np.arange(len(sizes)), n_windows)
        filled = np.minimum(sizes[owner] - (np.arange(len(owner)) - first[owner]) * WINDOW, WINDOW)
        step = max(1, CELLS // len(self.network.languages))
        for a in range(0, len(sizes), step):
            b = min(a + step, len(sizes))
            total = np.zeros((b - a, len(self.network.languages)))
            for low in range(first[a], ends[b - 1], step):
                part = slice(low, min(low + step, ends[b - 1]))
                shares = softmax(active[part] @ self.network.dense + self.network.dense_bias)
                np.add.at(total, owner[part] - a, shares * filled[part, None])
            total /= np.maximum(sizes[a:b], 1)[:, None]
            best[a:b], score[a:b] = total.argmax(1), total.max(1)
        return best, score


def training_windows(documents: DataFrame, text_col: str, label_col: str, key: Column) -> tuple[list[bytes], list[str]]:
    """Pieces of text from random places of random texts, about as many for every language."""
    labelled = documents.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull() & has_letter(F.col(text_col)))
    draw = F.pmod(F.xxhash64(key, F.lit("draw")), F.lit(1 << 40)) / float(1 << 40)
    languages = cut_lineage(labelled.groupBy(label_col).agg(F.count("*").alias("__n"), F.min(draw).alias("__least")))
    n_languages = languages.count()
    each = min(WINDOWS_PER_LANGUAGE, ALL_WINDOWS / max(n_languages, 1))
    drawn = (draw < each / F.col("__n")) | (draw == F.col("__least"))
    # Pieces of different lengths, so that short texts are learned as well.
    size = F.pmod(F.xxhash64(key, F.lit("size")), F.lit(WINDOW)) + 20
    start = F.pmod(F.xxhash64(key, F.lit("start")), F.greatest(F.length(text_col) - size, F.lit(0)) + 1) + 1
    rows = labelled.join(F.broadcast(languages), label_col).where(drawn).select(F.col(text_col).substr(start.cast("int"), size.cast("int")), label_col)
    rows = sorted(rows.limit(2 * ALL_WINDOWS + n_languages).collect())
    return [r[0].encode() for r in rows], [r[1] for r in rows]


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def learn_languages(documents: DataFrame, text_col: str = "text", label_col: str = "lang", id_col: str = "doc_id") -> Network | None:
    """A network fitted on a bounded sample of the labelled texts; None if there are none."""
    texts, labels = training_windows(documents, text_col, label_col, F.col(id_col))
    return train_network(texts, labels) if texts else None


def predict_languages(documents: DataFrame, network: Network | None, text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the probability of that language in the whole text.

    A text that is null or has no letter gets ``und`` and 0, and so does every text if
    there is no network.  Input columns of these names are replaced.
    """
    kept = [f for f in documents.schema.fields if f.name not in ("lang_pred", "score")]
    documents = documents.select(*(F.col(f"`{f.name}`") for f in kept))
    if network is None:
        return documents.withColumn("lang_pred", F.lit(UNDETERMINED)).withColumn("score", F.lit(0.0))
    ship_package(documents.sparkSession)
    names = [f.name for f in kept]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(network)
        for piece in pieces(batches, text_col):
            best, score = reader.likeliest(*text_bytes(piece.column(text_col)))
            yield pa.RecordBatch.from_arrays(
                [*map(piece.column, names), pa.array([network.languages[i] for i in best]), pa.array(np.minimum(score, 1.0))],
                names=[*names, "lang_pred", "score"])

    schema = T.StructType([*kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    known = F.coalesce(has_letter(F.col(text_col)), F.lit(False))
    return (documents.mapInArrow(predict, schema).withColumn("lang_pred", F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED))
            .withColumn("score", F.when(known, F.col("score")).otherwise(0.0)))
