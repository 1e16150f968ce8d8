"""Corpus operators against brute force, round trips and the libraries they must agree with."""

import hashlib
import os
import random
import re
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import known_language
from tessera.llm import language
from tessera.llm.bpe import BytePairCodec, decode_ids, encode_texts
from tessera.llm.components import connected_components
from tessera.llm.embeddings import similar_embeddings
from tessera.llm.fingerprints import PrefixHashes, compare_neighbours, edited_by_next
from tessera.llm.language import learn_languages, predict_languages
from tessera.llm.mixing import mix_sources
from tessera.llm.near_duplicates import near_duplicates, without_near_duplicates
from tessera.llm.passages import remove_repeated_passages
from tessera.llm.quality import checkpointed_features, learn_quality, score_quality
from tessera.llm.token_records import frame, read_token_records, unframe, write_token_records
from tessera.llm.url_lists import judge_captures
from tessera.llm.words import text_bytes
from tessera.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_words int, features int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, n, words="the a of river stone walks under light cold ember when seven birds sing loud".split()):
    return " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: copies, shared passages, nulls, blanks, repeated rows and a very long one.
    The last columns carry names that operators use themselves."""
    rng = random.Random(3)
    passage, base = prose(rng, 60), prose(rng, 150)
    near = base.split()
    near[75] = "changed"
    texts = [prose(rng, 80), f"{prose(rng, 20)}\n{passage} end", f"start {passage}\t{prose(rng, 9)}", base, base, " ".join(near),
             None, "", " \n ", "word", "word", "été ça  1.5!", prose(rng, 30_000), passage]
    rows = [(i * 3, t, "en", None if i % 5 == 0 else f"s{i % 3}", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, base, None, None, None, None)], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_match_brute_force(documents, empty):
    rows = [(r.doc_id, WORDS.findall(r.text or "")) for r in documents.collect()]
    first = {}
    for i, w in rows:
        for k in range(len(w) - 49 if i is not None else 0):
            first[tuple(w[k:k + 50])] = min(i, first.get(tuple(w[k:k + 50]), 10 ** 9))
    expected = Counter()
    for i, w in rows:
        drop = [False] * len(w)
        for k in range(len(w) - 49 if i is not None else 0):
            if first[tuple(w[k:k + 50])] < i:
                drop[k:k + 50] = [True] * 50
        expected[i, len(w), sum(drop), tuple(x for x, d in zip(w, drop) if not d)] += 1
    got = remove_repeated_passages(documents).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, tuple(WORDS.findall(r.kept_text))) for r in got) == expected
    assert remove_repeated_passages(empty).count() == 0


def test_bpe_agrees_with_the_tokenizers_library(documents, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, rng = Tokenizer.from_file(file), random.Random(1)
    with open(file, encoding="utf-8") as f:
        codec = BytePairCodec(f.read())
    for _ in range(500):
        text = "".join(rng.choice("aab  \n\te'sthdr1.,é　😀") for _ in range(30)) + rng.choice(["", "<|endoftext|> x"])
        ids = codec.encode(text).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids and codec.decode(np.array(ids, np.int64), np.array([0, len(ids)])) == [text]
    for r in decode_ids(encode_texts(documents, file), file).collect():
        assert r.decoded == (r.text or "")
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
    assert decode_ids(encode_texts(empty, file), file).count() == 0


def test_similar_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=(4, 16))
    vectors = [(centre[i % 4] + rng.normal(size=16) * 0.12).tolist() for i in range(200)]
    rows = [(i, v, i % 4 // 2) for i, v in enumerate(vectors)] + [
        (900, vectors[0], 0), (901, None, 0), (902, [0.0] * 16, 0), (903, [float("nan")] * 16, 0), (904, vectors[0], None), (905, [], 0), (906, [None] * 16, 1)]
    x = np.array([r[1] for r in rows[:201]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:201]])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    got = {r.vec_id: (r.class_id, r.n_links) for r in similar_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert [got[r[0]][1] for r in rows] == [*linked.sum(1).tolist(), 0, 0, 0, 0, 0, 0]
    assert got[900][0] == got[0][0] and all(got[i] == (i, 0) for i in range(901, 907))
    assert similar_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_quality_is_learned_from_labels(spark, empty):
    rng = random.Random(2)
    # Made-up good and junk texts: the junk shouts.
    rows = [(i, prose(rng, 40) if i % 2 else prose(rng, 40).upper().replace(" ", "!! ")) for i in range(300)] + [(300, None), (301, "")]
    described = checkpointed_features(spark.createDataFrame(rows, "doc_id long, text string"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(5, None), (None, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(described, learn_quality(described, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 1) for i in range(200, 300)) and 0 <= scores[300] == scores[301] <= 1
    none = learn_quality(described, labels.where("doc_id < 0"))
    assert {r.score for r in score_quality(described, none).collect()} == {0.5}
    assert checkpointed_features(empty.select("doc_id", "text")).count() == 0


def test_url_lists_judge_by_the_time_of_the_capture(spark):
    day = lambda d: datetime(2024, 1, d)
    changes = [("bad.org", "spam", True, day(5)), ("bad.org", "spam", False, day(10)), ("bad.org", "spam", True, day(20)),
               ("ok.net/forum/", "adult", True, day(1)), (None, "spam", True, day(1)), ("x.org", "spam", None, day(1))]
    asked = [("http://www.bad.org/x", 4, False), ("http://www.bad.org/x", 5, True), ("https://BAD.org:80?q", 9, True), ("http://bad.org", 10, False),
             ("http://bad.org", 25, True), ("http://notbad.org", 25, False), ("http://ok.net/forum/a/b#c", 2, True), ("http://ok.net/forums", 2, False), (None, 2, False), ("", 2, False)]
    captures = spark.createDataFrame([(i, u, day(d), "x") for i, (u, d, _) in enumerate(asked + asked[:2])], "id int, url string, fetched_at timestamp, rule string")
    got = judge_captures(captures, spark.createDataFrame(changes, "rule string, category string, listed boolean, changed_at timestamp"))
    assert [r.blocked for r in got.orderBy("id").collect()] == [b for _, _, b in asked + asked[:2]]


def test_prefix_hashes_find_common_extensions_and_neighbours(documents, empty):
    hashes = PrefixHashes(["abcabcx", "zabcabcy", ""])
    assert hashes.common_extension(np.array([0, 0, 0]), np.array([0, 3, 0]), np.array([1, 0, 2]), np.array([1, 0, 0])).tolist() == [6, 3, 0]
    rows = [(-1 if r.doc_id is None else r.doc_id, r.text or "") for r in documents.orderBy("doc_id", F.xxhash64("text")).collect()]
    got = compare_neighbours(documents).collect()
    expected = Counter((i, len(t), hashlib.sha256(edited_by_next(t, rows[(k + 1) % len(rows)][1]).encode()).hexdigest()) for k, (i, t) in enumerate(rows))
    assert Counter((-1 if r.doc_id is None else r.doc_id, r.n_chars, r.edited_sha256) for r in got) == expected
    assert len({r.fingerprint for r in got}) == len({t for _, t in rows})
    assert compare_neighbours(empty).count() == 0


def test_languages_are_told_apart(spark, documents, empty):
    rng = random.Random(4)
    # Two made-up languages with letters of their own.
    text = {"aa": lambda: prose(rng, 30, ["kala", "mina", "sola"]), "bb": lambda: prose(rng, 30, ["thurg", "wrex", "gry"])}
    rows = [(i, text[lang](), lang) for i, lang in enumerate(["aa", "bb"] * 150)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = learn_languages(labelled.where("doc_id < 200"))
    assert predict_languages(labelled.where("doc_id >= 200"), network).where("lang = lang_pred and score between 0.5 and 1").count() == 100
    odd = predict_languages(documents, network)
    assert odd.count() == documents.count() and odd.where("trim(coalesce(text, '')) = '' and lang_pred != 'und'").count() == 0
    assert learn_languages(empty) is None and predict_languages(empty, None).count() == 0


def test_texts_without_any_language_label_are_kept(spark):
    rows = [(1, "a river of stone"), (2, "été"), (3, None), (4, ""), (5, "12 + 3!")]
    unlabelled = spark.createDataFrame([(i, t, None, "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(r.doc_id for r in known_language(spark, unlabelled, "").collect()) == [1, 2]


def test_missing_language_labels_are_predicted(spark):
    rng = random.Random(8)
    # Two made-up languages; every fifth text has lost its label, and one has a label that its words do not suggest.
    words = {"aa": ["kala", "mina", "sola"], "bb": ["thurg", "wrex", "gry"]}
    rows = [(i, prose(rng, 30, words[lang]), None if i % 5 == 0 else lang, "s", 1) for i, lang in enumerate(["aa", "bb"] * 100)]
    docs = spark.createDataFrame([*rows, (200, prose(rng, 30, words["aa"]), "bb", "s", 1)], "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id: r.lang for r in known_language(spark, docs, "").collect()} == {i: "aa" if i % 2 == 0 else "bb" for i in range(200)} | {200: "bb"}


def test_every_language_is_learned_however_many_there_are(spark, monkeypatch):
    rng = random.Random(10)
    # Made-up languages, each with a word of its own.
    names = [f"l{i:03}" for i in range(210)]
    rows = [(i, prose(rng, 90, [name]), name) for i, name in enumerate(names * 4)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = learn_languages(labelled)
    assert network.languages == names
    texts = text_bytes(pa.array([None, *(r[1] for r in rows[:30]), ""]))
    best, score = language.Reader(network).likeliest(*texts)
    monkeypatch.setattr(language, "CELLS", 3 * len(names))  # few texts and windows at a time
    again, same = language.Reader(network).likeliest(*texts)
    assert best.tolist() == again.tolist() and np.allclose(score, same) and score[0] == score[-1] == 0 < score[1:-1].min()
    monkeypatch.setattr(language, "ALL_WINDOWS", 100)
    texts, labels = language.training_windows(labelled, "text", "lang", F.col("doc_id"))
    assert set(labels) == set(names) and len(texts) < 500


def test_near_duplicates_match_brute_force(documents, empty):
    rows = [(r.doc_id, WORDS.findall(r.text or "")) for r in documents.where("doc_id is not null").collect()]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for _, w in rows]
    similar = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    links = [sum(similar(s, t) for j, t in enumerate(sets) if i != j) for i, s in enumerate(sets)]
    got = near_duplicates(documents).collect()
    assert Counter((r.doc_id, r.n_links) for r in got) == Counter((rows[i][0], n) for i, n in enumerate(links))
    assert {r.class_id for r in got if r.doc_id in (9, 12, 15)} == {9}
    kept = without_near_duplicates(documents)
    assert kept.where("doc_id in (9, 12, 15)").count() == 1 and kept.where("doc_id is null").count() == 1
    assert near_duplicates(empty).count() == 0


def test_documents_that_share_an_id_are_judged_by_their_texts(spark):
    rng = random.Random(9)
    base, other, unique = prose(rng, 100), prose(rng, 100), prose(rng, 100)
    rows = [(1, base), (2, base + " end"), (2, unique), (3, other), (3, other + " end"), (4, None), (4, "")]
    kept = [tuple(r) for r in without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert len(kept) == 5 and {(1, base), (2, unique), (4, None), (4, "")} < set(kept)
    assert sum(i == 3 for i, _ in kept) == 1


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(500, i) for i in range(501, 600)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(61)} | {i: 500 for i in range(500, 600)}


def test_mix_comes_near_its_targets(spark, documents, empty):
    rng = random.Random(6)
    rows = [(i, prose(rng, rng.randrange(1, 60)), rng.choice(["a", "a", "a", "b", None])) for i in range(900)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sums = {r.source: r for r in mixed.groupBy("source").agg(F.sum(F.col("mix.size") * F.col("mix.copies")).alias("taken"), F.max("mix.target").alias("target"),
                                                             F.max("mix.source_size").alias("size"), F.max("mix.copies").alias("most")).collect()}
    total = sum(r["size"] for r in sums.values())
    assert abs(sum(r.target for r in sums.values()) - 1.5 * total) < 1e-6 * total
    assert all(abs(r.taken - r.target) <= 0.01 * r.target and r.most <= 2 and r.target <= 2 * r["size"] for r in sums.values())
    assert mix_sources(documents).count() == documents.count() and mix_sources(empty).count() == 0


def test_token_records_read_back_in_any_order(spark, documents, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    index = write_token_records(documents, file, new_run_dir(spark, "records"), 1)
    got = [(r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_records(index.orderBy(F.rand(1))).collect()]
    expected = [library.encode(r.text or "", add_special_tokens=False).ids + [1] for r in documents.orderBy("doc_id", F.xxhash64("text")).collect()]
    assert [ids for _, _, ids in sorted(got)] == expected and all(n == len(ids) for _, n, ids in got)
    assert [s for s, _, _ in sorted(got)] == np.cumsum([0, *map(len, expected)])[:-1].tolist()
    assert write_token_records(empty, file, new_run_dir(spark, "records"), 1).count() == 0
    record = bytearray(frame(np.array([5, 70_000], np.uint32)))
    assert unframe(bytes(record)).tolist() == [5, 70_000]
    record[14] ^= 1
    with pytest.raises(ValueError):
        unframe(bytes(record))
