"""Byte-level BPE encoding and decoding of whole texts.

A word starts as a doubly linked list of one symbol per byte.  A heap holds the merge
ranks of neighbouring symbols; the lowest is merged, its new neighbours are pushed, and
entries whose symbols have changed meanwhile are skipped.  Decoding concatenates the
bytes of the vocabulary entries.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.words import pieces
from tessera.session import ship_package

#: How byte-level BPE files split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Encoded words that a Python worker remembers; when there are more, it forgets the oldest half.
REMEMBERED_WORDS = 500_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable Latin-1
    characters stand for themselves, the other bytes for the characters from 256 on."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class KnownWords(dict):
    """Encoded words by their text; one that isn't known yet is encoded when it is asked for."""

    def __init__(self, merge: Callable[[bytes], list[int]]):
        super().__init__()
        self.merge = merge

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.merge(word.encode())).tobytes()
        if len(word) < 64:
            if len(self) >= REMEMBERED_WORDS:
                for old in list(islice(self, REMEMBERED_WORDS // 2)):
                    del self[old]
            self[word] = ids
        return ids


class BytePairCodec:
    """Encodes and decodes with a byte-level BPE file in the JSON format of the tokenizers library."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        vocabulary = spec["model"]["vocab"]
        as_bytes = lambda token: bytes(map(letters.__getitem__, token))
        self.entries = {i: as_bytes(token) for token, i in vocabulary.items()}
        self.first = [vocabulary[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocabulary[left] << 32 | vocabulary[right]] = rank
            self.merged.append(vocabulary[left + right])
        added = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.entries |= {i: token.encode() for token, i in added.items()}
        self.added = {token: np.uint32(i).tobytes() for token, i in added.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.split = regex.compile(SPLIT)
        self.known = KnownWords(self.merge)
        # All entries one after the other, and where each begins and ends.
        sizes = np.zeros(max(self.entries) + 1, np.int64)
        sizes[list(self.entries)] = [len(e) for e in self.entries.values()]
        self.letters = np.frombuffer(b"".join(self.entries[i] for i in sorted(self.entries)), np.uint8)
        self.ends = np.cumsum(sizes)
        self.sizes = sizes

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word."""
        symbols = [self.first[b] for b in word]
        n = len(symbols)
        if n == 1:
            return symbols
        ranks, merged = self.ranks, self.merged
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # An entry is rank and position in one number: the lowest rank first, then the leftmost.
        heap = [ranks[pair] * n + i for i in range(n - 1) if (pair := symbols[i] << 32 | symbols[i + 1]) in ranks]
        heapify(heap)
        while heap:
            rank, i = divmod(heappop(heap), n)
            j = after[i]
            if j == n or symbols[i] < 0 or ranks.get(symbols[i] << 32 | symbols[j]) != rank:
                continue  # stale: one of the two symbols was merged since
            symbols[i], symbols[j] = merged[rank], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := ranks.get(symbols[i] << 32 | symbols[k])) is not None:
                    heappush(heap, r * n + i)
            if (h := before[i]) >= 0 and (r := ranks.get(symbols[h] << 32 | symbols[i])) is not None:
                heappush(heap, r * n + h)
        return [s for s in symbols if s >= 0]

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, self.split.findall(text)))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; the file's added tokens are recognised in it."""
        if self.cut is None or self.cut.search(text) is None:
            return np.frombuffer(self._encode_plain(text), np.uint32)
        parts = [self.added[p] if p in self.added else self._encode_plain(p) for p in self.cut.split(text) if p]
        return np.frombuffer(b"".join(parts), np.uint32)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts whose ids lie between neighbouring ``bounds``."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        # Each byte's place among the vocabulary's is that in the result, moved by its token's offset.
        place = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(self.ends[ids] - ends, sizes)
        data = self.letters[place].tobytes()
        cuts = np.append(0, ends)[bounds].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


def _with_column(df: DataFrame, name: str, kind: T.DataType) -> tuple[T.StructType, list[str]]:
    kept = [f for f in df.schema.fields if f.name != name]
    return T.StructType([*kept, T.StructField(name, kind)]), [f.name for f in kept]


def encode_texts(df: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Adds ``ids_col``, the token ids of each whole text (array of int).

    Null and empty texts give an empty array.  All other columns and rows stay; a
    column already named ``ids_col`` is replaced.  The vocabulary file is read once,
    on the driver, and sent to the executors.
    """
    ship_package(df.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())
    schema, kept = _with_column(df, ids_col, T.ArrayType(T.IntegerType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(definition.value)
        for piece in pieces(batches, text_col):
            ids = [codec.encode(t) if t else np.zeros(0, np.uint32) for t in piece.column(text_col).to_pylist()]
            bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*map(piece.column, kept), column], names=[*kept, ids_col])

    return df.mapInArrow(encode, schema)


def decode_ids(df: DataFrame, tokenizer_file: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Adds ``text_col``, the text of each array of token ids, added tokens included; null for a null array."""
    ship_package(df.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())
    schema, kept = _with_column(df, text_col, T.StringType())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                piece = batch.slice(at, 500)
                ids = piece.column(ids_col)
                sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                texts = codec.decode(ids.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *sizes]))
                column = pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)
                yield pa.RecordBatch.from_arrays([*map(piece.column, kept), column], names=[*kept, text_col])

    return df.mapInArrow(decode, schema)


_CODEC: dict[str, BytePairCodec] = {}


def shared_codec(definition: str) -> BytePairCodec:
    """One codec for all tasks that a Python worker runs, so that known words stay known."""
    if definition not in _CODEC:
        _CODEC.clear()
        _CODEC[definition] = BytePairCodec(definition)
    return _CODEC[definition]
