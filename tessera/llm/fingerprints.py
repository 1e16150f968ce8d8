"""Document fingerprints from prefix polynomial hashes.

For every text, an array holds the polynomial hash of each prefix modulo a prime.  Two
entries give the hash of any span, so spans are compared without touching their
characters, and the longest common extension of two positions is found by binary
search.  A fingerprint samples the hashes of all spans of 16 characters: their range is
cut into 64 slots, and each slot keeps its smallest hash.  The share of slots in which
two fingerprints agree estimates the share of spans that the texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import mix, pieces
from tessera.session import new_run_dir, ship_package, write_table

PRIME = (1 << 31) - 1
BASES = (1_000_003, 69_069_001)
SPAN, SLOTS, EMPTY = 16, 64, 0xFFFF

_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` or more powers of ``base`` modulo PRIME."""
    known = _POWERS.get(base, np.ones(1, np.int64))
    while len(known) < n:
        known = np.concatenate([known, known * pow(base, len(known), PRIME) % PRIME])
    _POWERS[base] = known
    return known


class PrefixHashes:
    """Prefix hash arrays of several texts, one after the other in one array per base."""

    def __init__(self, texts: list[str]):
        letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.at = np.cumsum(self.sizes) - self.sizes
        self.place = np.arange(len(letters)) - np.repeat(self.at, self.sizes)
        longest = int(self.sizes.max(initial=0)) + 1
        self.sums = [np.append(0, np.cumsum((letters + 1) * powers(b, longest)[self.place] % PRIME)) for b in BASES]
        self.longest = longest

    def span(self, text: np.ndarray, start: np.ndarray, stop: np.ndarray, base: int = 0) -> np.ndarray:
        """Hash of characters ``start`` to ``stop`` of each text, the same wherever a span stands."""
        a = self.at[text]
        raised = (self.sums[base][a + stop] - self.sums[base][a + start]) % PRIME
        inverse = powers(pow(BASES[base], -1, PRIME), self.longest)
        return raised * inverse[start] % PRIME

    def common_extension(self, text: np.ndarray, start: np.ndarray, other: np.ndarray, other_start: np.ndarray) -> np.ndarray:
        """How many characters from ``start`` on equal those of the other text from ``other_start`` on."""
        low = np.zeros(len(text), np.int64)
        high = np.minimum(self.sizes[text] - start, self.sizes[other] - other_start)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = np.ones(len(text), dtype=bool)
            for b in range(len(BASES)):
                same &= self.span(text, start, start + middle, b) == self.span(other, other_start, other_start + middle, b)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def fingerprints(self) -> tuple[list[str], np.ndarray]:
        """Fingerprint strings, and their slots as an array (texts x SLOTS)."""
        n = len(self.sizes)
        slots = np.full(n * SLOTS, np.iinfo(np.int64).max)
        owner = np.repeat(np.arange(n), self.sizes)
        width = np.minimum(self.sizes, SPAN)  # a shorter text is one span
        starts = self.place <= (self.sizes - width)[owner]
        owner, start = owner[starts], self.place[starts]
        hashes = mix(self.span(owner, start, start + width[owner]).astype(np.uint64) + np.uint64(1))
        slot = (hashes >> np.uint64(58)).astype(np.int64)
        np.minimum.at(slots, owner * SLOTS + slot, (hashes & np.uint64((1 << 58) - 1)).astype(np.int64))
        # The smallest hashes of long texts begin alike, so their last bits are kept.
        slots = np.where(slots == np.iinfo(np.int64).max, EMPTY, slots % EMPTY).reshape(n, SLOTS)
        every, none = np.arange(n), np.zeros(n, np.int64)
        whole = [self.span(every, none, self.sizes, b) for b in range(len(BASES))]
        head = np.stack([*whole, self.sizes], axis=1).astype(">u4").tobytes().hex()
        body = slots.astype(">u2").tobytes().hex()
        return [head[i * 24:i * 24 + 24] + body[i * SLOTS * 4:(i + 1) * SLOTS * 4] for i in range(n)], slots


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of slots that agree among those used by either fingerprint; 1 for two empty texts."""
    used = (a != EMPTY) | (b != EMPTY)
    return np.where(used.any(1), ((a == b) & used).sum(1) / np.maximum(used.sum(1), 1), 1.0)


def fingerprint_texts(df: DataFrame, text_col: str = "text", out_col: str = "fingerprint") -> DataFrame:
    """Adds the fingerprint of each whole text (null counts as empty); equal texts have equal fingerprints."""
    ship_package(df.sparkSession)
    kept = [f for f in df.schema.fields if f.name != out_col]
    names = [f.name for f in kept]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_col):
            marks, _ = PrefixHashes([t or "" for t in piece.column(text_col).to_pylist()]).fingerprints()
            yield pa.RecordBatch.from_arrays([*map(piece.column, names), pa.array(marks)], names=[*names, out_col])

    return df.mapInArrow(add, T.StructType([*kept, T.StructField(out_col, T.StringType())]))


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, shared_start long")
#: A partition also returns its first text and its last document, whose neighbour is elsewhere.
_ROWS = RESULT + ", part int, first_text string, last_text string"


def edited_by_next(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the start of the following text."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_row(ids: list, texts: list[str]) -> dict[str, list]:
    """Result columns of all texts but the last, each against the one after it."""
    n = len(texts) - 1
    edited = [edited_by_next(a, b) for a, b in zip(texts, texts[1:])]
    hashes = PrefixHashes(texts + edited)
    marks, slots = hashes.fingerprints()
    own, other = np.arange(n), n + 1 + np.arange(n)
    zero = np.zeros(n, np.int64)
    return {"doc_id": ids[:n], "n_chars": hashes.sizes[:n], "edited_sha256": [hashlib.sha256(e.encode()).hexdigest() for e in edited],
            "fingerprint": marks[:n], "edited_fingerprint": marks[n + 1:], "near_edited": likeness(slots[own], slots[other]),
            "near_next": likeness(slots[own], slots[own + 1]), "shared_start": hashes.common_extension(own, zero, other, zero)}


def compare_neighbours(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all documents against an edited form and the next document.

    Documents stand in ascending order of id (rows without one first, equal ids by a
    hash of their text); after the last comes the first.  The edited form has the second
    half of the text replaced by the start of the next document.  ``near_edited`` and
    ``near_next`` are the likeness of fingerprints, ``shared_start`` is the number of
    characters before the first difference to the edited form.
    """
    spark = documents.sparkSession
    ship_package(spark)
    schema = T._parse_datatype_string(_ROWS)
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = last_id = None
        for piece in pieces(batches, "text", 2 << 20):
            ids, texts = piece.column("doc_id").to_pylist(), [t or "" for t in piece.column("text").to_pylist()]
            if first is None:
                first = texts[0]
            else:
                ids, texts = [last_id, *ids], [last, *texts]
            last_id, last = ids[-1], texts[-1]
            if len(ids) > 1:
                done = compare_row(ids, texts)
                empty = [None] * (len(ids) - 1)
                yield pa.RecordBatch.from_arrays([pa.array(done.get(f.name, empty), f.type) for f in arrow], schema=arrow)
        if first is not None:
            edge = {"doc_id": last_id, "part": TaskContext.get().partitionId(), "first_text": first, "last_text": last}
            yield pa.RecordBatch.from_arrays([pa.array([edge.get(f.name)], f.type) for f in arrow], schema=arrow)

    tie = F.xxhash64(text_col)
    ordered = (documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), tie.alias("tie"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie"))
    rows = write_table(ordered.mapInArrow(walk, schema), new_run_dir(spark, "fingerprints"))
    names = T._parse_datatype_string(RESULT).names
    # One row per partition is open: its last document meets the first of the next partition.
    edges = rows.where("part is not null").select("doc_id", "part", "first_text", "last_text")
    order = Window.orderBy("part")
    parts = edges.select("part", F.coalesce(F.lead("part").over(order), F.min("part").over(Window.partitionBy())).alias("next_part"))
    pairs = (edges.join(parts, "part").join(edges.select(F.col("part").alias("next_part"), F.col("first_text").alias("following")), "next_part")
             .select("doc_id", "last_text", "following"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                done = compare_row([row["doc_id"], None], [row["last_text"], row["following"]])
                yield pa.RecordBatch.from_arrays([pa.array(done[n], arrow.field(n).type) for n in names], names=names)

    return rows.where("part is null").select(names).unionByName(pairs.mapInArrow(close, RESULT))
