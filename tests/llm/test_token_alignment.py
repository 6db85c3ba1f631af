"""Aligned tokens against whole texts given to both tokenizers, pair by pair."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest

from tests.conftest import tables_dir
from tillroll.llm.token_alignment import align_tokenizers
from tillroll.llm.tokens import byte_letters


@pytest.fixture(scope="module")
def paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder with the tokenizer files")
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts: list[str | None], path_a: str, path_b: str) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    letters = {letter: byte for byte, letter in byte_letters().items()}
    groups = []
    for text in texts:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        parts = [
            [bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
            [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]],
        ]
        own = []
        if text and b"".join(parts[0]) == b"".join(parts[1]) == f" {text}".encode():
            ends = [list(accumulate(map(len, side))) for side in parts]
            done = [0, 0]
            for cut in sorted({*ends[0]} & {*ends[1]}):
                upto = [side.index(cut, start) + 1 for side, start in zip(ends, done, strict=True)]
                own.append(tuple(i[start:end] for i, start, end in zip(ids, done, upto, strict=True)))
                done = upto
        groups.append(own)
    links = [[(x, y) for g in own for x in g[0] for y in g[1]] for own in groups]
    held = Counter(pair for own in links for pair in set(own))
    best = {}
    for (x, _), n in held.items():
        best[x] = max(n, best.get(x, 0))
    out = []
    for own, found in zip(groups, links, strict=True):
        text = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in own)
        digest = hashlib.sha256(text.encode()).hexdigest() if own else ""
        numbers = [sum(len(g[s]) for g in own) for s in (0, 1)]
        out.append((*numbers, len(own), len(found), sum(held[p] == best[p[0]] for p in found), sum(held[p] for p in found), digest))
    return out


def aligned(docs, paths) -> list[tuple]:
    return [tuple(r) for r in align_tokenizers(docs, *paths).collect()]


def test_equals_whole_texts_on_odd_strings(spark, paths):
    pick = random.Random(2)
    parts = ["word", " ", " ", " ", "  ", "\n", "\t", "\r\n", "don't", "über", "日本語", "▁", "<0x0A>", "</s>", "<|endoftext|>", "é", " ", "　", "\x1c", "12345", "...", "{}();", "🙂", "ÄÖ", "aaaaaaaaaaaa", "\x00", "=" * 300, "​", "ﬁ"]
    texts = [None, "", " ", "  ", "a", " a", "a ", "a  b", "= " * 500, "ab" * 3000, *["".join(pick.choices(parts, k=pick.randrange(1, 30))) for _ in range(600)]]
    texts += texts[-20:]
    docs = spark.createDataFrame([(None if k == 7 else k, t, "own", 1) for k, t in enumerate(texts)], "doc_id long, text string, digest string, block int")
    found = sorted(aligned(docs.repartition(4), paths), key=lambda r: 7 if r[0] is None else r[0])
    expected = plain_alignment(texts, *paths)
    assert sum(e[0] > 0 for e in expected) > 300
    for text, row, own in zip(texts, found, expected, strict=True):
        assert row[1:] == own, repr(text)
    assert aligned(docs.limit(0), paths) == []


def test_equals_whole_texts_on_the_sample_documents(spark, paths):
    docs = spark.read.parquet(f"{tables_dir('odd')}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    expected = [(i, *own) for (i, _), own in zip(rows, plain_alignment([t for _, t in rows], *paths), strict=True)]
    assert Counter(aligned(docs, paths)) == Counter(expected)
