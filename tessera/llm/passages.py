"""Removes passages that already occur in an earlier document.

Every run of ``window`` consecutive words is a window.  A window is repeated when the
same words also start in a document with a smaller id; every word that a repeated
window covers is removed.  Windows are judged on the input, never on what is left.

Windows are partitioned the way k-mer counters partition DNA.  The minimiser of a
window is the smallest hash among its groups of four words, so equal windows share a
minimiser, and so do most neighbouring windows of a document: such a run travels as
one packed string to the partition of its minimiser.  There, rows arrive in order of
document id, a sort of the window hashes finds each window's first document, and runs
of repeated windows come back as word ranges.  A partition keeps the distinct windows
of one minimiser at a time, however many copies there are, and copies of a string
within a piece of input are settled before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import PIECE_BYTES, pieces, release_memory, rolling_hashes, split_words, text_bytes, word_hashes
from tessera.session import ship_package

GROUP_WORDS = 4

#: Rows and characters of text that shape the dictionary which makes packed strings
#: small; it has no influence on results.
DICTIONARY_ROWS, DICTIONARY_CHARS = 400, 3000

_RUNS = T.StructType([
    T.StructField("minimiser", T.LongType()), T.StructField("doc", T.LongType()), T.StructField("row_key", T.LongType()),
    T.StructField("start", T.IntegerType()), T.StructField("windows", T.IntegerType()), T.StructField("packed", T.BinaryType()),
])
_RANGES = T.StructType([
    T.StructField("doc", T.LongType()), T.StructField("row_key", T.LongType()),
    T.StructField("from_word", T.IntegerType()), T.StructField("to_word", T.IntegerType()),
])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    size, span, reach = len(values) - width + 1, values, 1
    while reach * 2 <= width:
        span = np.minimum(span[:-reach], span[reach:])
        reach *= 2
    return np.minimum(span[:size], span[width - reach:width - reach + size])


def pack_runs(piece: pa.RecordBatch, window: int, compressor: zstandard.ZstdCompressor) -> pa.RecordBatch:
    """Runs of windows with one minimiser, from rows of (doc, row_key, text).

    Where several documents of the piece hold the same run, only the smallest id sends
    its words; the others are known to repeat it and send a row without words.
    """
    words = split_words(piece.column("text"))
    n_words = np.diff(words.first)
    owner = np.repeat(np.arange(len(n_words)), n_words)
    n = len(owner)
    group = min(GROUP_WORDS, window)
    if n < window:
        return pa.RecordBatch.from_pylist([], schema=_arrow(_RUNS))
    least = sliding_min(rolling_hashes(word_hashes(words), group), window - group + 1)
    whole = owner[:n - window + 1] == owner[window - 1:]
    new = np.ones(len(least), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[1:len(least)] != owner[:len(least) - 1]) | ~whole[:-1]
    at = np.flatnonzero(new & whole)
    if not len(at):
        return pa.RecordBatch.from_pylist([], schema=_arrow(_RUNS))
    stop = np.append(at[1:], len(least))
    good = np.cumsum(np.append(0, whole))
    length = good[stop] - good[at]  # windows of a run are consecutive and whole
    # Words with exactly one space after each, so that equal words give equal bytes.
    sizes = words.ends - words.starts + 1
    offsets = np.append(0, np.cumsum(sizes))
    flat = np.full(offsets[-1], 0x20, np.uint8)
    flat[np.arange(offsets[-1] - n) + np.repeat(np.arange(n), sizes - 1)] = words.data[_inside(words.data)]
    flat = flat.tobytes()
    texts = [flat[a:b] for a, b in zip(offsets[at].tolist(), (offsets[at + length + window - 1] - 1).tolist())]
    doc = piece.column("doc").to_numpy(zero_copy_only=False)[owner[at]]
    key = piece.column("row_key").to_numpy(zero_copy_only=False)[owner[at]]
    codes = pa.array(texts, pa.large_binary()).dictionary_encode().indices.to_numpy(zero_copy_only=False)
    smallest = np.full(codes.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, codes, doc)
    repeated = doc > smallest[codes]
    packed = [None if r else compressor.compress(t) for r, t in zip(repeated.tolist(), texts)]
    start = at - words.first[owner[at]]
    return pa.RecordBatch.from_arrays(
        [pa.array(least[at].view(np.int64)), pa.array(doc), pa.array(key), pa.array(start.astype(np.int32)),
         pa.array(length.astype(np.int32)), pa.array(packed, pa.binary())], schema=_arrow(_RUNS))


def _inside(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def repeated_ranges(batches: Iterator[pa.RecordBatch], window: int, dictionary: bytes) -> Iterator[pa.RecordBatch]:
    """Word ranges covered by repeated windows, from runs sorted by (minimiser, doc)."""
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdDecompressor()
    seen, seen_doc, current = np.zeros(0, np.uint64), np.zeros(0, np.int64), None
    for batch in batches:
        minimiser = batch.column("minimiser").to_numpy()
        if not len(minimiser):
            continue
        doc, key, start, length = (batch.column(c).to_numpy() for c in ("doc", "row_key", "start", "windows"))
        packed = batch.column("packed")
        settled = packed.is_null().to_numpy(zero_copy_only=False)
        out = [(doc[settled], key[settled], start[settled], start[settled] + length[settled] + window - 1)]
        open_ = np.flatnonzero(~settled)
        if minimiser[0] != current:
            seen, seen_doc = seen[:0], seen_doc[:0]
        if len(open_):
            texts = pa.array([unpack.decompress(x) for x in packed.filter(pa.array(~settled)).to_pylist()], pa.binary())
            words = split_words(texts.cast(pa.string()))
            hashes = rolling_hashes(word_hashes(words), window)
            n = length[open_]
            run = np.repeat(np.arange(len(open_)), n)
            nth = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
            hashes = hashes[words.first[run] + nth]
            docs = doc[open_][run]
            # Rows are in order of doc within a minimiser, so the first of equal hashes has the smallest.
            every, first, group = np.unique(np.concatenate([seen, hashes]), return_index=True, return_inverse=True)
            earliest = np.concatenate([seen_doc, docs])[first]
            again = docs > earliest[group[len(seen):]]
            edge = np.diff(np.concatenate([[0], again.view(np.int8), [0]]))
            edge_at = np.concatenate([[True], run[1:] != run[:-1]])
            begin = again & (edge_at | (edge[:-1] == 1))
            end = again & (np.append(edge_at[1:], True) | (edge[1:] == -1))
            a, b = np.flatnonzero(begin), np.flatnonzero(end)
            row = open_[run[a]]
            out.append((doc[row], key[row], start[row] + nth[a], start[row] + nth[b] + window))
            last = minimiser[open_][run] == minimiser[-1]
            if minimiser[-1] == current:
                last = np.concatenate([np.ones(len(seen), dtype=bool), last])
            else:
                last = np.concatenate([np.zeros(len(seen), dtype=bool), last])
            keep = np.unique(group[last])
            seen, seen_doc = every[keep], earliest[keep]
        elif minimiser[-1] != current:
            seen, seen_doc = seen[:0], seen_doc[:0]
        current = minimiser[-1]
        columns = [np.concatenate(c) for c in zip(*out)]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2].astype(np.int32)),
                                          pa.array(columns[3].astype(np.int32))], schema=_arrow(_RANGES))
    release_memory()


def cut_ranges(text: str, ranges: list[dict]) -> tuple[int, str]:
    """Number of words in ``ranges`` of ``text``, and the text without them and the space after them."""
    words = split_words(pa.array([text]))
    drop = np.zeros(len(words.starts) + 1, np.int32)
    for r in ranges:
        drop[r["from_word"]] += 1
        drop[r["to_word"]] -= 1
    drop = np.cumsum(drop)[:-1] > 0
    turn = np.flatnonzero(np.diff(np.concatenate([[True], drop, [True]]).astype(np.int8)))
    data = words.data.tobytes()
    where = np.append(words.starts, len(data))
    return int(drop.sum()), b"".join(data[where[a]:where[b]] for a, b in zip(turn[::2], turn[1::2])).decode()


def row_key(text: Column) -> Column:
    """Tells apart rows that share an id."""
    return F.xxhash64(text)


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             carry: tuple[str, ...] = (), window: int = 50) -> DataFrame:
    """Documents without the passages that an earlier document has.

    Returns one row per input row: the id, the columns in ``carry``, ``n_words``,
    ``n_removed`` and ``kept_text``.  A text without repeats stays as it is; elsewhere
    removed words go with the white space after them.  Null and empty texts give
    ``n_words`` 0 and an empty ``kept_text``.  Rows with the same id never remove each
    other's words.  Rows without an id are kept whole and remove nothing.  Other input
    columns, whatever their names, are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    source = documents.select(F.col(id_col).cast("long").alias("doc"), row_key(F.col(text_col)).alias("row_key"),
                              F.col(text_col).alias("text"))
    sample = [r[0].encode() for r in source.where("length(text) > 200").select(F.substring("text", 1, DICTIONARY_CHARS))
              .limit(DICTIONARY_ROWS).collect()]
    strings = [s[i:i + 450] for s in sample for i in range(0, len(s), 450)]
    dictionary = zstandard.train_dictionary(32768, strings).as_bytes() if len(strings) > 500 else b""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        if shared:
            shared.precompute_compress(level=3)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_dict_id=False)
        for piece in pieces(batches, "text"):
            yield pack_runs(piece, window, compressor)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return repeated_ranges(batches, window, dictionary)

    ranges = (source.where("doc is not null and text is not null").mapInArrow(send, _RUNS)
              .repartition("minimiser").sortWithinPartitions("minimiser", "doc").mapInArrow(judge, _RANGES)
              .groupBy("doc", "row_key").agg(F.collect_list(F.struct("from_word", "to_word")).alias("ranges")))

    kept = [documents.schema[c] for c in (id_col, *carry)]
    small = documents.select(*(F.col(c) for c in (id_col, *carry)), F.col(text_col).alias("__text"),
                             F.col(id_col).cast("long").alias("__doc"), row_key(F.col(text_col)).alias("__key"))
    squeezed = T.StructType([*kept, T.StructField("__doc", T.LongType()), T.StructField("__key", T.LongType()),
                             T.StructField("__packed", T.BinaryType())])
    result = T.StructType([*kept, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("kept_text", T.StringType())])

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for piece in pieces(batches, "__text"):
            data, bounds = text_bytes(piece.column("__text"))
            data = data.tobytes()
            packed = pa.array([press.compress(data[a:b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([*(piece.column(f.name) for f in squeezed.fields[:-1]), packed], schema=_arrow(squeezed))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for piece in pieces(batches, "__packed", PIECE_BYTES // 4):  # text shrinks to about a quarter
            texts = [unpack.decompress(x).decode() if x else "" for x in piece.column("__packed").to_pylist()]
            n_words = np.diff(split_words(pa.array(texts, pa.large_string())).first)
            removed = [0] * len(texts)
            for i, r in enumerate(piece.column("ranges").to_pylist()):
                if r:
                    removed[i], texts[i] = cut_ranges(texts[i], r)
            yield pa.RecordBatch.from_arrays([*(piece.column(f.name) for f in kept), pa.array(n_words.astype(np.int64)),
                                              pa.array(removed, pa.int64()), pa.array(texts, pa.string())], schema=_arrow(result))

    packed = small.mapInArrow(squeeze, squeezed)
    return (packed.join(ranges, (F.col("__doc") == F.col("doc")) & (F.col("__key") == F.col("row_key")), "left")
            .select(*packed.columns, "ranges").mapInArrow(cut, result))


def joined_words(text: Column) -> Column:
    """The words of ``text`` with one space between them."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))
