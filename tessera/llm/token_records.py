"""Token sequences as length-delimited binary records, with an index for shuffled reads.

A record is the payload's length (8 bytes), the masked checksum of those 8 bytes (4),
the payload, and its masked checksum (4), all little-endian.  The checksum is CRC-32,
masked by a rotation of 15 bits and a constant, so that stored checksums can themselves
be data that is checked.  The payload is one byte, the bytes per id (2 or 4), then the ids.

A table beside the files has one row per record: document, file, offset and length.
Reading in any order takes only that table.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.bpe import byte_letters
from tessera.llm.words import distinct_words, pieces, split_words
from tessera.session import ship_package, write_table

#: Encoded words that a task remembers; when there are more, it starts afresh.
REMEMBERED_WORDS = 400_000
#: Marks that never share a token with letters before them.
MARKS = "!#$%&*+,./:;<=>?@|"

INDEX = ("doc_id long, part int, file string, offset long, length int, start_in_file long, n_tokens long")


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(ids: np.ndarray) -> bytes:
    """The record of one sequence."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    payload = bytes([width]) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked(length)) + payload + struct.pack("<I", masked(payload))


def unframe(record: bytes) -> np.ndarray:
    """The sequence of a record; a wrong length or checksum is an error."""
    length, check = struct.unpack_from("<QI", record)
    payload = record[12:-4]
    if check != masked(record[:8]) or length != len(payload) or struct.unpack("<I", record[-4:])[0] != masked(payload):
        raise ValueError("damaged record: its length or checksum is wrong")
    return np.frombuffer(payload, f"<u{payload[0]}", offset=1)


class WordEncoder:
    """Encodes texts with the tokenizers library, asking it only for words not seen before.

    This needs a BPE tokenizer that lowers capitals, has no token for white space, and
    parts letters from marks.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.known: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Encodes words into ``known``.

        Letters with marks after them are two token groups.  Where normalising the
        letters only lowers them, they go straight to the library's merging.
        """
        known, stems, merge, whole = self.known, self.stems, self.tokenizer.model.tokenize, []
        for word in words:
            stem = word.rstrip(MARKS)
            low = stem.lower()
            ids = stems.get(low)
            if ids is None or not stem.isascii():
                if not stem.isalpha() or not (stem.isascii() or len(low) == len(stem) and "\u03a3" not in stem
                                              and is_normalized("NFC", stem) and is_normalized("NFC", low)):
                    whole.append(word)
                    continue
                if ids is None:
                    letters = low if low.isascii() else low.encode().decode("latin-1").translate(self.letters)
                    ids = stems[low] = array("I", [t.id for t in merge(letters)]).tobytes()
            end = word[len(stem):]
            if end:
                if end not in known:
                    known[end] = array("I", self.tokenizer.encode(end, add_special_tokens=False).ids).tobytes()
                ids += known[end]
            known[word] = ids
        for at in range(0, len(whole), 10_000):
            part = whole[at:at + 10_000]
            for word, encoded in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                known[word] = array("I", encoded.ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each."""
        words = split_words(texts)
        codes, values = distinct_words(words)
        values = values.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            self.stems.clear()
        self.learn([w for w in values if w not in self.known])
        ids = [self.known[w] for w in values]
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        each = size[codes]
        total = np.append(0, np.cumsum(each))
        take = np.arange(total[-1]) + np.repeat((np.cumsum(size) - size)[codes] - total[:-1], each)
        return flat[take], np.diff(total[words.first])


_ENCODER: dict[str, WordEncoder] = {}


def shared_encoder(definition: str) -> WordEncoder:
    if definition not in _ENCODER:
        _ENCODER.clear()
        _ENCODER[definition] = WordEncoder(definition)
    return _ENCODER[definition]


def write_token_records(documents: DataFrame, tokenizer_file: str, folder: str, end_id: int,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every text, appends ``end_id``, and writes the records in ascending order of id.

    ``folder`` must be one that all executors reach.  Returns the index (also stored in
    ``folder``/index): doc_id, file, offset, length, n_tokens and ``start``, the number
    of ids in all records before.  Null and empty texts hold only the end id.  Rows
    without an id come first; rows with the same id are in order of a hash of their
    text.  Files carry unique names and the index names only those of finished tasks,
    so a task that runs twice, or is lost half-way, does no harm.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    schema = T._parse_datatype_string(INDEX)
    names = schema.names

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        encoder = shared_encoder(definition.value)
        part, out, offset, start = TaskContext.get().partitionId(), None, 0, 0
        where = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.rec"
        try:
            for piece in pieces(batches, "text"):
                if out is None:
                    store, path = fs.FileSystem.from_uri(with_scheme(where))
                    store.create_dir(path.rpartition("/")[0])
                    out = store.open_output_stream(path)
                flat, counts = encoder.encode(piece.column("text"))
                ends = np.cumsum(counts)
                records = [frame(np.append(flat[e - n:e], np.uint32(end_id))) for n, e in zip(counts.tolist(), ends.tolist())]
                out.write(b"".join(records))
                lengths, tokens = np.array([len(r) for r in records]), counts + 1
                offsets, starts = offset + np.cumsum(lengths) - lengths, start + np.cumsum(tokens) - tokens
                offset, start = offsets[-1] + lengths[-1], starts[-1] + tokens[-1]
                n = len(records)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(np.full(n, part, np.int32)), pa.array([where] * n), pa.array(offsets),
                     pa.array(lengths.astype(np.int32)), pa.array(starts), pa.array(tokens)], names=names)
        finally:
            if out is not None:
                out.close()

    ties = F.xxhash64(text_col)
    ordered = (documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), ties.alias("tie"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie"))
    rows = write_table(ordered.mapInArrow(write, schema), f"{folder}/parts")
    # One row per file: how many ids are in the files before it.
    files = rows.groupBy("part", "file").agg(F.sum("n_tokens").alias("n"))
    before = files.select(F.col("file").alias("__file"), (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    index = rows.join(before, F.col("file") == F.col("__file")).select(
        "doc_id", "file", "offset", "length", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens")
    return write_table(index, f"{folder}/index")


def with_scheme(path: str) -> str:
    """``path`` as pyarrow takes it: with a scheme, and file:///x for file:/x."""
    if path.startswith("file:"):
        return "file://" + path.removeprefix("file:").removeprefix("//")
    return path if "://" in path else f"file://{path}"


def read_token_records(index: DataFrame) -> DataFrame:
    """Adds to index rows, in whatever order and choice, ``ids``: the record's ids as
    little-endian unsigned 32-bit integers.  Lengths and checksums are checked."""
    ship_package(index.sparkSession)
    schema = T.StructType([*(f for f in index.schema.fields if f.name != "ids"), T.StructField("ids", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        name, source = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                piece, ids = batch.slice(at, 1000), []
                for where, offset, length in zip(*(piece.column(c).to_pylist() for c in ("file", "offset", "length"))):
                    if where != name:
                        store, path = fs.FileSystem.from_uri(with_scheme(where))
                        name, source = where, store.open_input_file(path)
                    ids.append(unframe(source.read_at(length, offset)).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in schema.names[:-1]), pa.array(ids, pa.binary())], names=schema.names)

    return index.mapInArrow(read, schema)
