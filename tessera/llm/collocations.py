"""Phrases whose words occur together, counted with an index of word sequences per shard.

A shard is some millions of words of text.  Its index orders all places in the text by the
words that follow (as far as a phrase can reach) and by the words that precede; a phrase is
an interval of places in both orders.  The word before each place and the word after it give
all extensions of all intervals at once, with their counts.  Counts are summed across shards.

Only phrases of frequent parts can be frequent.  So shards first count words, then pairs of
frequent words, then longer phrases of frequent pairs; in between, each shard is told which
of its words and pairs are frequent in the whole language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import Words, distinct_words, release_memory, text_bytes
from tessera.session import new_run_dir, ship_package

#: Longest phrase, in words.
LONGEST = 4
#: About as many bytes of text make up a shard.
SHARD_BYTES = 12 << 20

BREAKS = ".,;:!?\n\v\f\r"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(BREAKS.encode())] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True


class Spans(NamedTuple):
    """Phrases as intervals: where each begins among the places ordered by following words
    (``lo``) and by preceding words (``back``), and how many places it has."""

    lo: np.ndarray
    back: np.ndarray
    count: np.ndarray


class WordIndex:
    """Two-way index of a sequence of word numbers, 0 standing for a break between pieces."""

    def __init__(self, words: np.ndarray, longest: int = LONGEST):
        words = np.concatenate([[0], words, [0]]).astype(np.int64)  # every place then has a word or break before and after it
        self.size = int(words.max()) + 1
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=self.size))])
        self.before = np.roll(words, 1)[_ordered(words, longest)]
        self.after = np.roll(words, -1)[_ordered(words[::-1], longest, backwards=True)]
        # Places of each word in both columns, to count it up to any place.
        self.places = [np.sort(column * len(words) + np.arange(len(words))) for column in (self.before, self.after)]

    def words(self) -> Spans:
        """The intervals of all single words."""
        lo = self.starts[1:-1]
        return Spans(lo, lo.copy(), np.diff(self.starts)[1:])

    def extend(self, spans: Spans, left: bool) -> tuple[np.ndarray, np.ndarray, Spans]:
        """All phrases that have one more word on one side: per phrase the number of the
        span it extends, the word, and its own span.  Breaks don't extend."""
        column, lo, other = (self.before, spans.lo, spans.back) if left else (self.after, spans.back, spans.lo)
        n = len(column)
        of = np.repeat(np.arange(len(lo)), spans.count)
        inside = np.arange(len(of)) - np.repeat(np.cumsum(spans.count) - spans.count, spans.count)
        keys, count = np.unique(of * self.size + column[lo[of] + inside], return_counts=True)
        source, word = np.divmod(keys, self.size)
        # In the order of the other side, extensions follow each other by their word.
        behind = np.cumsum(count) - count
        first = np.searchsorted(source, source)
        new_other = other[source] + behind - behind[first]
        # In this side's order, a word's phrases stand as the rest of the phrase does.
        seen = np.searchsorted(self.places[0 if left else 1], word * n + lo[source]) - self.starts[word]
        new = self.starts[word] + seen
        used = word > 0
        spans = Spans(new, new_other, count) if left else Spans(new_other, new, count)
        return source[used], word[used], Spans(*(x[used] for x in spans))


def _ordered(words: np.ndarray, longest: int, backwards: bool = False) -> np.ndarray:
    """Places in the order of the ``longest`` words from each one on; equal ones in any order."""
    pairs = words << 32 | np.append(words[1:], 0)  # two words to a number
    columns = [np.append(pairs[d:], np.zeros(min(d, len(pairs)), np.int64)) for d in range(0, longest, 2)]
    order = np.lexsort(columns[::-1])
    return len(words) - 1 - order if backwards else order


def split_pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Words of lower-cased texts, given as bytes and the places where texts begin and end.

    Returns each word's value as a number, the values, the text it belongs to, and whether
    it begins a piece, that is, doesn't continue the word before it.
    """
    data = _LOWER[data]
    stops = np.concatenate([[0], np.cumsum(_BREAK[data])])
    data = np.where(_BREAK[data], np.uint8(0x20), data)
    inside = ~_GAP[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    codes, values = distinct_words(Words(data, starts, ends, bounds))
    text = np.searchsorted(bounds, starts, side="right") - 1
    piece = stops[starts] + text  # grows with every stop and every text
    return codes, values, text, np.append(True, np.diff(piece) > 0)[:len(codes)]


def with_breaks(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The words with a 0 before each one that begins a piece."""
    return np.insert(words, np.flatnonzero(begins), 0)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until they hold a shard's worth of text."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.column("text").nbytes
        if size >= SHARD_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _piece_end(data: np.ndarray, bounds: np.ndarray, at: int) -> int:
    """Where to end a shard that begins at ``at``: at the last end of a piece within its size,
    or at the first one if a single piece is longer."""
    end = at + SHARD_BYTES
    if end >= len(data):
        return len(data)
    text = int(bounds[np.searchsorted(bounds, end, side="right") - 1])
    stops = np.flatnonzero(_BREAK[data[max(at, text):end]])
    if len(stops):
        return max(at, text) + int(stops[-1]) + 1
    if text > at:
        return text
    text = int(bounds[np.searchsorted(bounds, end)])
    stops = np.flatnonzero(_BREAK[data[end:text]])
    return end + int(stops[0]) + 1 if len(stops) else text


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Texts in shards: their bytes, the bounds of texts in them, and their languages."""
    for group in _groups(batches):
        data, bounds = text_bytes(group.column("text").combine_chunks())
        langs = group.column("lang").combine_chunks()
        at = 0
        while at < len(data):
            end = _piece_end(data, bounds, at)
            first, last = np.searchsorted(bounds, at, side="right") - 1, np.searchsorted(bounds, end)
            yield data[at:end], np.clip(bounds[first:last + 1] - at, 0, end - at), langs[first:last]
            at = end
    release_memory()


def _record(schema: pa.Schema, size: int, **columns: object) -> pa.RecordBatch:
    """Rows with the given columns; one value stands for all rows, and other columns are null."""
    def column(field: pa.Field) -> pa.Array:
        value = columns.get(field.name)
        if isinstance(value, (np.ndarray, pa.Array)):
            return pa.array(value, field.type) if isinstance(value, np.ndarray) else value.cast(field.type)
        return pa.array([value] * size, field.type)

    return pa.RecordBatch.from_arrays([column(f) for f in schema], schema=schema)


_WORDS = pa.schema([("shard", pa.int64()), ("stream", pa.binary()), ("lang", pa.string()), ("word", pa.string()),
                    ("number", pa.int32()), ("n", pa.int64())])
_PAIRS = pa.schema([("shard", pa.int64()), ("first", pa.int64()), ("second", pa.int64()), ("n", pa.int64())])
#: Words of a shard are numbered below this, so that shard and number make one id.
_NUMBERS = 1 << 30


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per shard its text as numbers of words, and a row with the count of each of its words."""
    task = TaskContext.get().partitionId() << 13
    for k, (data, bounds, langs) in enumerate(_shards(batches)):
        codes, values, text, begins = split_pieces(data, bounds)
        lang = langs.dictionary_encode()
        keys, number, n = np.unique(lang.indices.to_numpy()[text].astype(np.int64) * max(len(values), 1) + codes, return_inverse=True, return_counts=True)
        of_lang, of_word = np.divmod(keys, max(len(values), 1))
        yield _record(_WORDS, 1, shard=task + k, stream=with_breaks(number.astype(np.int32) + 1, begins).tobytes())
        for at in range(0, len(keys), 100_000):
            part = slice(at, at + 100_000)
            yield _record(_WORDS, len(keys[part]), shard=task + k, lang=lang.dictionary.take(pa.array(of_lang[part])),
                          word=values.take(pa.array(of_word[part])), number=np.arange(at, at + len(keys[part])) + 1, n=n[part])


def _frequent_words(row: dict[str, pa.Scalar]) -> tuple[np.ndarray, np.ndarray]:
    """A shard's text with its frequent words numbered in the order of their ids (0 for others), and the ids."""
    stream = np.frombuffer(row["stream"].as_buffer(), np.int32)
    numbers, ids = _values(row["numbers"]), _values(row["ids"])
    order = np.argsort(ids)
    rank = np.zeros(int(stream.max(initial=0)) + 1, np.int64)
    rank[numbers[order]] = np.arange(len(ids)) + 1
    return _single_breaks(rank[stream]), ids[order]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}
    release_memory()


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per shard a row with the count of each pair of frequent words."""
    for row in _rows(batches):
        words, ids = _frequent_words(row)
        index = WordIndex(words, 2)
        second, first, spans = index.extend(index.words(), left=True)
        for at in range(0, len(first), 200_000):
            part = slice(at, at + 200_000)
            yield _record(_PAIRS, len(first[part]), shard=row["shard"].as_py(), first=ids[first[part] - 1], second=ids[second[part]], n=spans.count[part])


def count_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per shard a row with the count of each phrase of three and four words whose pairs are all frequent."""
    for row in _rows(batches):
        words, ids = _frequent_words(row)
        frequent = np.searchsorted(ids, _values(row["first"])) + 1 << 32 | np.searchsorted(ids, _values(row["second"])) + 1
        joined = np.isin(words[:-1] << 32 | words[1:], frequent)
        used = np.append(False, joined) | np.append(joined, False)
        words = _single_breaks(with_breaks(np.where(used, words, 0), np.append(True, ~joined)[:len(words)]))
        index = WordIndex(words)
        second, first, pairs = index.extend(index.words(), left=True)
        of, before, triples = index.extend(pairs, left=True)
        phrase = np.column_stack([before, first[of], second[of] + 1])
        of, after, fours = index.extend(triples, left=False)
        for words, counted in ((phrase, triples), (np.column_stack([phrase[of], after]), fours)):
            for at in range(0, len(words), 200_000):
                part = ids[words[at:at + 200_000] - 1]
                yield pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(pa.array(part.ravel()), part.shape[1]).cast(pa.list_(pa.int64())),
                                                  pa.array(counted.count[at:at + 200_000])], names=["ids", "n"])


def _values(cell: pa.Scalar) -> np.ndarray:
    return cell.values.to_numpy(zero_copy_only=False)


def _single_breaks(words: np.ndarray) -> np.ndarray:
    """Several breaks in a row say no more than one."""
    return words[(words != 0) | np.append(True, words[:-1] != 0)[:len(words)]]


def frequent_phrases(documents: DataFrame, least: int = 30, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Exact counts of all phrases of up to four words that have ``least`` occurrences.

    Returns the languages (``lang`` and ``n``, all their words), the frequent words (``id``,
    ``lang``, ``word``) and the phrases (``ids``, the ids of their words, and ``f``).
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "collocations")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"))
    counted = stored(texts.mapInArrow(count_words, "shard long, stream binary, lang string, word string, number int, n long"), "shards")
    found = counted.where("word is not null")
    sizes = found.groupBy("lang").agg(F.sum("n").alias("n"))
    # One shuffle both sums a word's counts and keeps its shards, at most one row for each;
    # where it was found first is its id.
    alike = Window.partitionBy("lang", "word")
    own = F.col("shard") * _NUMBERS + F.col("number")
    words = stored(found.select("shard", "number", "lang", "word", own.alias("own"), F.min(own).over(alike).alias("id"), F.sum("n").over(alike).alias("f"))
                   .where(F.col("f") >= least), "words")
    known = words.groupBy("shard").agg(F.collect_list("number").alias("numbers"), F.collect_list("id").alias("ids"))
    streams = counted.where("stream is not null").select("shard", "stream").join(known, "shard")
    alike = Window.partitionBy("first", "second")
    pairs = stored(streams.mapInArrow(count_pairs, "shard long, first long, second long, n long")
                   .select("shard", "first", "second", F.min("shard").over(alike).alias("lead"), F.sum("n").over(alike).alias("f"))
                   .where(F.col("f") >= least), "pairs")
    known = pairs.groupBy("shard").agg(F.collect_list("first").alias("first"), F.collect_list("second").alias("second"))
    longer = (streams.join(known, "shard").mapInArrow(count_long, "ids array<long>, n long")
              .groupBy("ids").agg(F.sum("n").alias("f")).where(F.col("f") >= least))
    words = words.where("own = id")
    phrases = (words.select(F.array("id").alias("ids"), "f")
               .unionByName(pairs.where("shard = lead").select(F.array("first", "second").alias("ids"), "f")).unionByName(longer))
    return sizes, words.select("id", "lang", "word"), stored(phrases, "phrases")


def collocations(documents: DataFrame, least: int = 30, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words of each language whose words occur together the most.

    A-Z are lower-cased, and texts are split into pieces at ``.,;:!?`` and line ends; phrases
    don't cross pieces.  A phrase found ``a`` times (``least`` or more) that is cut into parts
    found ``l`` and ``r`` times scores floor(2,000,000 a / (l + r)); its lowest-scoring cut
    counts, the first one on a tie.  A phrase is left out if a longer one around it has 80% of
    its occurrences.  ``n`` is the number of words of the language.  Null texts are empty, a
    null language is ``und``; repeated rows count each, and other columns are ignored.
    """
    sizes, words, phrases = frequent_phrases(documents, least, text_col, lang_col)
    size = F.size("ids")
    longer = phrases.where(size > 2).select(F.explode(F.array(F.slice("ids", 1, size - 1), F.expr("slice(ids, 2, size(ids) - 1)"))).alias("ids"), "f")
    # A longer phrase than by one word has no more occurrences than the one in between.
    around = longer.groupBy("ids").agg(F.max("f").alias("around"))
    candidates = (phrases.where(size > 1).withColumnRenamed("f", "a").join(around, "ids", "left")
                  .where("around is null or 100 * cast(around as decimal(20)) < 80 * cast(a as decimal(20))"))
    cuts = candidates.select("ids", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).selectExpr(
        "ids", "a", "k", "slice(ids, 1, k) as first", "slice(ids, k + 1, size(ids) - k) as rest")
    cuts = (cuts.join(phrases.select(F.col("ids").alias("first"), F.col("f").alias("l")), "first")
            .join(phrases.select(F.col("ids").alias("rest"), F.col("f").alias("r")), "rest")
            .withColumn("score", F.expr("(2000000 * cast(a as decimal(20))) div (cast(l as decimal(20)) + r)")))
    scored = cuts.groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    spelled = (scored.select("ids", "a", "cut", F.posexplode("ids").alias("place", "id")).join(words, "id")
               .groupBy("ids", "a", "cut", "lang").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
               .withColumn("phrase", F.array_join(F.col("words.word"), " ")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
