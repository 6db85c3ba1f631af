"""Every corpus job on rows with nulls, repeats and clashing column names."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.samples import prose, sample_texts
from tillroll.llm.decontamination import find_test_items
from tillroll.llm.line_dedup import dedup_lines
from tillroll.llm.ngram_join import ngram_jaccard_join
from tillroll.llm.secret_scan import secrets_per_document
from tillroll.llm.substring_dedup import dedup_substrings

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_removed string, doc_text string"


def rows_of(spark, texts: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), "own", None) for i, t in texts], SCHEMA)


def test_repeated_rows_are_no_copies_of_each_other(spark):
    lines = "\n".join(" ".join(prose(k, 12)) for k in range(20, 26))
    docs = rows_of(spark, [(1, lines), (1, lines), (2, lines), (2, lines), (None, lines), (None, None)])
    words = len(lines.split())
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in dedup_substrings(docs).collect()) == [(0, 0, 0), (0, words, 0)] + [(1, words, 0)] * 2 + [(2, words, words)] * 2
    assert sorted((r.doc_id or 0, r.n_lines, r.n_removed) for r in dedup_lines(docs).collect()) == [(0, 0, 0), (0, 6, 0)] + [(1, 6, 0)] * 2 + [(2, 6, 6)] * 2


def test_links_with_repeated_rows_and_rows_without_id(spark):
    base = prose(30, 100)
    near = [*base[:50], "changed", *base[51:]]
    docs = rows_of(spark, [(4, " ".join(base)), (4, " ".join(base)), (7, " ".join(near)), (None, " ".join(base)), (None, None)])
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.n_links) for r in ngram_jaccard_join(docs).collect())
    assert found == [(0, 0, 0, 0), (0, 96, 0, 0), (4, 96, 4, 2), (4, 96, 4, 2), (7, 96, 4, 2)]


def test_secrets_of_repeated_rows_count_once(spark):
    # Made-up credentials.
    docs = rows_of(spark, [(1, "token=abcdefgh12"), (1, "token=abcdefgh12"), (None, "token=abcdefgh12"), (2, None)])
    assert sorted((r.doc_id or 0, r.n_assign, r.spans) for r in secrets_per_document(docs).collect()) == [(0, 0, ""), (1, 1, "assign:0:16"), (1, 1, "assign:0:16"), (2, 0, "")]


def test_test_items_in_rows_without_id(spark):
    item = " ".join(prose(31, 30))
    found = find_test_items(rows_of(spark, [(None, item), (3, item)]), spark.createDataFrame([(1, item), (None, item)], "item_id long, text string"))
    assert sorted((r.doc_id or 0, r.item_id) for r in found.collect()) == [(0, 1), (3, 1)]


@pytest.mark.parametrize("texts", [[], [(None if k == 3 else k, t) for k, t in enumerate(sample_texts())] + [(0, sample_texts()[0])]])
def test_stages_keep_columns_and_clean_documents(spark, tmp_path, texts):
    docs = rows_of(spark, texts)
    spark.createDataFrame([(1, " ".join(prose(32, 30)))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    kept = {r.doc_id for r in docs.collect()}
    if texts:
        assert {None, 0, 9, 10, 17} <= kept and not kept & {1, 2, 18}
    else:
        assert not kept


def test_lines_of_documents_without_a_length_column(spark, tmp_path):
    docs = rows_of(spark, [(1, "a\nb\nc\nd"), (2, "a\nb\nc\ne")]).drop("n_chars")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "a\nb\nc\nd"), (2, "e")]
