"""Packing: the tokens of every text come back from their sequences, which are few and without gaps."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import documents, sample_texts
from tillroll.llm.packing import SEQUENCE_TOKENS, pack_documents, plan_sequences
from tillroll.llm.tokens import word_tokenizer


@pytest.fixture
def path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_make_the_round_trip(spark, path):
    whole = Tokenizer.from_file(path)
    rows = pack_documents(documents(spark), path, with_ids=True).collect()
    for i, text in enumerate(sample_texts()):
        own = sorted((r for r in rows if r.doc_id == i * 3), key=lambda r: r.piece)
        assert [t for r in own for t in r.ids] == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length == SEQUENCE_TOKENS for r in own[:-1])
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= SEQUENCE_TOKENS
    assert pack_documents(documents(spark).limit(0), path).count() == 0


def test_words_alone_tokenize_like_whole_texts(path):
    texts = ["<|endoftext|> a", "ΟΔΟΣ İ ẞ", "é x y", "don't I'LL 123 ½ \x1c b", "𝒳 ﬁ", "", None, "a<|startoftext|>b"]
    ids, bounds = word_tokenizer(path).encode(pa.array(texts))
    whole = Tokenizer.from_file(path)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_every_character_has_the_ids_of_the_file(path):
    """Also characters that no table assigns yet; each after a letter, since some combine."""
    whole = Tokenizer.from_file(path)
    characters = [chr(c) for c in range(0x33480) if not 0xD800 <= c < 0xE000]
    words = ["a" + c + "b" for c in characters if not c.isspace()]
    ids, length = word_tokenizer(path).word_ids(words)
    ends = np.cumsum(length)
    encoded = [e.ids for e in whole.encode_batch(words, add_special_tokens=False)]
    assert [ids[b - n : b].tolist() for b, n in zip(ends, length, strict=True)] == encoded


def test_rows_without_id_and_repeated_rows_are_packed(spark, path):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.length) for r in pack_documents(docs, path).collect()) == [(0, 1), (0, 3), (1, 3), (1, 3)]


@pytest.mark.parametrize("pieces", [1, 37, 5000, 200_000])
def test_plans_place_every_piece_in_few_sequences(pieces):
    lengths = np.clip(np.random.default_rng(pieces).lognormal(6, 1, pieces).astype(int), 1, SEQUENCE_TOKENS)
    counts = np.bincount(lengths, minlength=SEQUENCE_TOKENS + 1)
    plan = plan_sequences(counts)
    placed = np.zeros_like(counts)
    for times, content in plan:
        assert sum(content) <= SEQUENCE_TOKENS
        np.add.at(placed, content, times)
    assert (placed == counts).all()
    assert sum(times for times, _ in plan) <= 1.01 * lengths.sum() / SEQUENCE_TOKENS + 2
