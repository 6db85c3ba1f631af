"""Near-duplicate, line and substring deduplication against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.samples import documents, prose, sample_texts
from tillroll.llm.components import connected_components
from tillroll.llm.fm_index import FMIndex
from tillroll.llm.line_dedup import dedup_lines
from tillroll.llm.ngram_join import InvertedIndex, _deal_to_indexes, _search, ngram_jaccard_join
from tillroll.llm.storage import Stage
from tillroll.llm.substring_dedup import WINDOW_WORDS, _deal_to_shards, dedup_substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> set:
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_join_finds_every_link(spark):
    sets = {i * 3: shingles(t) for i, t in enumerate(sample_texts())}
    near = {a: {b for b in sets if a != b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0} for a in sets}

    def reachable(doc: int) -> set:
        seen, todo = {doc}, [doc]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        return seen

    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in ngram_jaccard_join(documents(spark)).collect()}
    assert found == {a: (len(sets[a]), min(reachable(a)), len(near[a])) for a in sets}


def test_empty_tables_stay_empty(spark):
    none = documents(spark, []).limit(0)
    assert ngram_jaccard_join(none).count() == dedup_lines(none).count() == dedup_substrings(none).count() == 0


def test_probing_and_merging_agree():
    pick = np.random.default_rng(3)
    common = np.arange(40, dtype=np.int64)
    sets = [np.unique(np.concatenate([pick.choice(common, 36, replace=False), 100 + pick.integers(0, 50, k % 9)])) for k in range(60)]
    index = InvertedIndex(np.arange(60), np.ones(60, int), np.array([len(s) for s in sets]), np.concatenate(sets))
    for own in sets:
        linked = {k for k, s in enumerate(sets) if len(s) <= 4 * len(own) / 3 and 100 * len(np.intersect1d(own, s)) >= 75 * len(np.union1d(own, s))}
        assert set(index.linked(own).tolist()) == linked


def links_of_cut_blocks(spark, blocks: list[list[set]], most: int) -> tuple[dict, dict]:
    """Linked documents per document: found in indexes of about most shingles, and by brute force."""
    sets = {1000 * b + k: (b, s) for b, block in enumerate(blocks) for k, s in enumerate(block)}
    members = spark.createDataFrame([(b, doc, 1, sorted(s)) for doc, (b, s) in sets.items()], "block long, doc_id long, copies long, shingles array<long>")
    dealt = _deal_to_indexes(members, Stage(spark, "test-indexes"), most).repartition("block", "part").sortWithinPartitions("block", "part", "guest", "doc_id")
    found = Counter()
    for row in dealt.mapInArrow(_search, "a long, b long, links long").where("links is not null").collect():
        found[row.a] += row.links
    expected = {a: sum(a != b and x == y and 100 * len(s & t) >= 75 * len(s | t) for b, (y, t) in sets.items()) for a, (x, s) in sets.items()}
    return dict(found), {a: n for a, n in expected.items() if n}


def test_links_do_not_depend_on_the_size_of_an_index(spark):
    pick = random.Random(8)
    block = [set(pick.sample(range(0, 90, 3), 24)) | set(pick.sample(range(1, 90, 3), pick.randrange(4))) for _ in range(150)]
    found, expected = links_of_cut_blocks(spark, [block], 400)
    assert found == expected and len(expected) > 50


def test_guests_of_an_index_without_sets_link_elsewhere():
    columns = {"block": [1, 1, 1, 1], "part": [0, 0, 1, 1], "guest": [True, True, False, False], "doc_id": [5, 6, 5, 6], "copies": [1] * 4, "shingles": [[1, 2, 3, 4]] * 4}
    rows = [r for found in _search(iter(pa.table(columns).to_batches())) for r in found.to_pylist()]
    assert {r["a"]: r["links"] for r in rows if r["links"]} == {5: 1, 6: 1}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Stage(spark, "test-components")).collect()
    assert {(r.node, r.component) for r in found} == {(k, 1) for k in range(1, 41)} | {(k, 100) for k in range(100, 160)}


def test_lines_of_repeated_windows_go(spark):
    docs = documents(spark)
    seen, expected = set(), {}
    for i, text in enumerate(sample_texts()):
        lines, gone = (text or "").split("\n"), set()
        for k in range(len(lines) - 2):
            window = tuple(lines[k : k + 3])
            if "".join(window).strip(" "):
                gone |= {k, k + 1, k + 2} if window in seen else set()
                seen.add(window)
        kept = "\n".join(line for k, line in enumerate(lines) if k not in gone)
        expected[i * 3] = (None, 0, 0) if text is None else (kept, len(lines), len(gone))
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns, "n_lines", "n_removed"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in result.collect()} == expected


def without_repeated_windows(texts: list[str | None]) -> dict:
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - WINDOW_WORDS + 1):
            window = tuple(words[k : k + WINDOW_WORDS])
            gone |= set(range(k, k + WINDOW_WORDS)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[i * 3] = (len(words), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest())
    return expected


def test_words_of_repeated_windows_go(spark):
    found = dedup_substrings(documents(spark)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text, r.kept_sha256) for r in found} == without_repeated_windows(sample_texts())


def test_a_common_phrase_does_not_fill_a_shard(spark):
    footer = prose(70, 12)
    texts = sample_texts() + [" ".join(prose(100 + k, 25) + footer + prose(200 + k % 50, 25)) for k in range(60)]
    docs = documents(spark, texts)

    def largest(most: int) -> int:
        shards = _deal_to_shards(docs, Stage(spark, "test-shards"), most)
        return shards.groupBy("key").agg(F.sum(F.greatest(F.size("words"), F.lit(1))).alias("words")).agg(F.max("words")).first()[0]

    assert largest(300) <= 300 < largest(1_000_000)
    found = dedup_substrings(docs, 300).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text, r.kept_sha256) for r in found} == without_repeated_windows(texts)


def test_backward_search_finds_the_earliest_occurrence():
    symbols = np.random.default_rng(5).integers(1, 4, 400)
    starts = np.arange(len(symbols) - 5)
    found, earliest = FMIndex(np.append(symbols, 0), 6).earliest_repeated(symbols, starts, 6)
    runs = [tuple(symbols[k : k + 6]) for k in starts]
    assert dict(zip(found.tolist(), earliest.tolist(), strict=True)) == {k: runs.index(r) for k, r in enumerate(runs) if runs.count(r) > 1}
