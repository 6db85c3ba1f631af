"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tests.conftest import tables_dir
from tillroll.llm import collocations
from tillroll.llm.collocations import TwoWayIndex, mine_collocations


def plain_collocations(rows: list[tuple[str | None, str | None]], least: int, most: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = tuple(re.findall(r"[^ \t]+", piece))
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(words[k : k + size] for k in range(len(words) - size + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: n for p, n in own.items() if n >= least}
        inside = {(p[i:j], n) for p, n in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        scored = []
        for p, a in frequent.items():
            if len(p) > 1 and (p, a) not in inside:
                score, _, left, right = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def mined(docs, **limits) -> list[tuple]:
    return sorted(tuple(r) for r in mine_collocations(docs, **limits).collect())


def test_extending_from_both_ends_counts_every_phrase():
    codes = np.array([0, *np.random.default_rng(3).choice([0, 1, 2, 3], 400, p=[0.1, 0.4, 0.3, 0.2]), 0], np.int32)
    index = TwoWayIndex(*(TwoWayIndex.symbols_before(side, 5) for side in (codes, codes[::-1])))
    counts = np.bincount(codes)
    place = np.cumsum(counts)[:-1]
    phrases, intervals = [(1,), (2,), (3,)], (place, place, counts[1:])
    for size in range(2, 6):
        plain = Counter(p for k in range(len(codes) - size + 1) if 0 not in (p := tuple(codes[k : k + size].tolist())))
        parent, word, *ends = index.extend(*intervals, 1)
        assert {(*phrases[p], w): n for p, w, n in zip(parent, word.tolist(), ends[2], strict=True)} == plain
        parent, word, *intervals = index.grow(*intervals)
        phrases = [(w, *phrases[p]) for p, w in zip(parent, word.tolist(), strict=True)]
        assert dict(zip(phrases, intervals[2].tolist(), strict=True)) == plain


def test_equals_a_plain_count_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SUMMED_WORDS", 2000)
    pick = random.Random(11)
    words = ["New", "york", "NEW", "é", "a", "b", "c", "of", "the", "x.y", "über", "É"]
    texts = ["".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "; ", "\x0b"]) for _ in range(pick.randrange(120))) for _ in range(150)]
    rows = [(pick.choice(["en", "de", None]), t) for t in texts] + [("en", None), ("en", ""), ("fr", "..."), ("fr", "one"), *[("it", "in the same words again")] * 9]
    docs = spark.createDataFrame([(lang, t, "own", 1) for lang, t in rows], "lang string, text string, phrase string, n int").repartition(3)
    for least, most in [(2, 2000), (8, 15)]:
        expected = plain_collocations(rows, least, most)
        assert len(expected) > 20 and mined(docs, least=least, most=most, shard_words=500) == expected
    assert mined(docs.limit(0)) == []


def test_equals_a_plain_count_on_the_sample_documents(spark):
    docs = spark.read.parquet(f"{tables_dir('odd')}/documents.parquet")
    assert mined(docs) == plain_collocations([(r.lang, r.text) for r in docs.select("lang", "text").collect()], 100, 2000)
