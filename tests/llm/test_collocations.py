"""Phrase counts and scores against plain loops over made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tessera.llm import collocations as module
from tessera.llm.collocations import WordIndex, collocations

SCHEMA = "doc_id long, text string, lang string, ids int, n int, word string"


def test_both_sides_of_the_index_extend_to_right_counts():
    rng = random.Random(2)
    for _ in range(60):
        words = [rng.randrange(rng.choice([2, 4, 9])) for _ in range(rng.randrange(60))]
        grams = {k: Counter(g for i in range(len(words) - k + 1) if 0 not in (g := tuple(words[i:i + k]))) for k in range(1, 5)}
        index = WordIndex(np.array(words, np.int64))
        spans, phrases = index.words(), [(w,) for w in range(1, index.size)]
        for k, left in ((2, rng.random() < 0.5), (3, rng.random() < 0.5), (4, rng.random() < 0.5)):
            of, word, spans = index.extend(spans, left)
            phrases = [(w, *phrases[i]) if left else (*phrases[i], w) for i, w in zip(of.tolist(), word.tolist())]
            assert dict(zip(phrases, spans.count.tolist())) == grams[k]


def plain(rows, least, top):
    found, size = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang] += len(words)
            found.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    candidates = {p: a for p, a in found.items() if len(p) > 2 and a >= least}
    inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
    for (lang, *p), a in candidates.items():
        if any(len(q) > len(p) + 1 and q[0] == lang and 100 * f >= 80 * a and inside(tuple(p), q[1:]) for q, f in candidates.items()):
            continue
        cuts = [(2_000_000 * a // (found[lang, *p[:k]] + found[lang, *p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        out.append((lang, -score, -a, " ".join(p).encode(), found[lang, *p[:k]], found[lang, *p[k:]]))
    ranked = {}
    for lang, score, a, phrase, l, r in sorted(out):
        rank = ranked.setdefault(lang, [])
        if len(rank) < top:
            rank.append((lang, len(rank) + 1, phrase.decode(), -a, l, r, size[lang], -score))
    return sorted(x for rows in ranked.values() for x in rows)


def test_phrases_match_plain_loops(spark):
    rng = random.Random(4)
    common = "New York city hall,of the north. über Straße;old\tman! THE sea".split(" ")

    def text():
        return " ".join(rng.choice(common) if rng.random() < 0.7 else rng.choice(["new york city", "a a a", "the old man and the sea", f"x{rng.randrange(50)}"])
                        for _ in range(rng.randrange(60))) + rng.choice(["", "\n", "  ", "\r\n", " . "])
    rows = [(text(), rng.choice(["en", "en", "de", None])) for _ in range(150)]
    rows += [(None, "en"), ("", "fr"), (" .. ", None), rows[0], ("one " * 20_000 + "two", "es"), ("a,b" * 9, "und")]
    df = spark.createDataFrame([(i, t, lang, 1, 2, "x") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(4)
    got = sorted(tuple(r) for r in collocations(df, least=5, top=40).collect())
    assert got == plain(rows, 5, 40)
    assert collocations(df.limit(0)).count() == 0


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(module, "SHARD_BYTES", 40)
    texts = ["short", None, "one two. three four, " * 20, "no stops at all " * 9, "", "end. ", "z" * 100 + ".a b"]
    batches = [pa.record_batch({"text": texts[:3], "lang": list("abc")}), pa.record_batch({"text": texts[3:], "lang": list("defg")})]
    pieces = []
    for data, bounds, langs in module._shards(iter(batches)):
        codes, values, text, begins = module.split_pieces(data, bounds)
        assert len(data) <= 200
        for code, t, begin in zip(codes, text, begins):
            pieces += [[langs[int(t)].as_py()]] if begin else []
            pieces[-1].append(values[int(code)].as_py())
    expected = [[lang, *w] for lang, t in zip("abcdefg", texts) for p in re.split(r"[.,;:!?\x0A-\x0D]", t or "") if (w := p.split())]
    assert pieces == expected
