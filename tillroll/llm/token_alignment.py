"""How two tokenizers cut the same texts: which tokens of one stand where which tokens of the other do.

Where tokens of both end together, they close a group; tokens that share a group
are linked. Most groups hold one token of each with the same bytes, and which
two those are is known from the vocabularies alone. So these pairs are counted
in vectors as long as a vocabulary, and only pairs from irregular groups go
through a shuffle.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.memory import release_memory, then_release
from tillroll.llm.storage import Stage
from tillroll.llm.tokens import byte_letters
from tillroll.llm.words import blocks_of

#: Text that one block holds; each block counts a pair once per document and sends it once.
BLOCK_BYTES = 6 << 20
#: Words of a block whose tokens are looked at together.
RUN_WORDS = 1 << 16
#: Characters tokenized in one call.
CALL_CHARS = 1 << 18
#: Links of a group from which on its repeated tokens are counted instead of paired one by one.
LARGE_GROUP = 256

# Neither tokenizer looks across a single space between other characters.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

BLOCKS = (
    "block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, digest array<string>, "
    "words array<int>, word_bounds array<int>, links array<int>, times array<int>, link_bounds array<int>, "
    "regular array<int>, regular_docs array<int>, pairs array<long>, pair_docs array<int>"
)
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


@dataclass
class AlignedWords:
    """Distinct words with their tokens' numbers, groups as text, and links. Links of word i are bounds[i] to bounds[i + 1]."""

    readable: np.ndarray  # per word, whether both tokenizers give its bytes back
    numbers: np.ndarray  # per word: tokens of A and B, groups, links
    groups: pa.Array
    pair: np.ndarray  # id of A times 65536 plus id of B
    times: np.ndarray
    bounds: np.ndarray


def _runs(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of consecutive runs, given by where each starts and its length."""
    ends = np.cumsum(length)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(start - (ends - length), length)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in order; sorting is faster here than numpy's hash table."""
    values = np.sort(values)
    return values[np.append(values[1:] != values[:-1], True)] if len(values) else values


class Alignment:
    """A byte-level BPE file of `tokenizers` (A) and a sentencepiece model with byte fallback (B)."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=path_b)
        byte = {letter: value for value, letter in byte_letters().items()}
        tokens = [self.a.id_to_token(i) for i in range(self.a.get_vocab_size())]
        bytes_a = [bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode() for t in tokens]
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.length_a = np.array([len(x) for x in bytes_a])
        self.length_b = np.array([len(x) for x in bytes_b])
        self.start_b = np.cumsum(self.length_b) - self.length_b
        self.text_b = np.frombuffer(b"".join(bytes_b), np.uint8)
        # Single bytes come last, so that a written piece of the same bytes is preferred.
        same = {x: i for i, x in sorted(enumerate(bytes_b), key=lambda item: not self.b.is_byte(item[0]))[::-1]}
        #: For each id of A the id of B with the same bytes, or -1.
        self.identity = np.array([same.get(x, -1) for x in bytes_a])
        digits = [str(i).encode() for i in range(max(len(tokens), len(pieces)))]
        self.digits = np.array([list(d.ljust(6, b" ")) for d in digits], np.uint8)
        self.n_digits = np.array([len(d) for d in digits])

    def align(self, words: list[str]) -> AlignedWords:
        """Align distinct words, each with its leading space."""
        # White space at the end of a word could join the next one.
        alone = [w[-1:].isspace() or w[1:2].isspace() for w in words]
        parts, start, size = [], 0, 0
        for k, word in enumerate(words):
            if k > start and (alone[k] or alone[k - 1] or size + len(word) > CALL_CHARS):
                parts.append(self._align_together(words[start:k]))
                start, size = k, 0
            size += len(word)
        parts.append(self._align_together(words[start:]))
        bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.bounds) for p in parts]))])
        joined = [np.concatenate([getattr(p, name) for p in parts]) for name in ("readable", "numbers", "pair", "times")]
        return AlignedWords(joined[0], joined[1], pa.concat_arrays([p.groups for p in parts]), joined[2], joined[3], bounds)

    def _align_together(self, words: list[str]) -> AlignedWords:
        text = "".join(words)
        data = np.frombuffer(text.encode(), np.uint8)
        a = np.array(self.a.encode(text, add_special_tokens=False).ids, np.int64)
        b = np.array(self.b.encode(text[1:]), np.int64)
        back = self.text_b[_runs(self.start_b[b], self.length_b[b])]
        if not np.array_equal(back, data) or self.length_a[a].sum() != len(data):
            if len(words) > 1:
                half = len(words) // 2
                first, second = self._align_together(words[:half]), self._align_together(words[half:])
                return AlignedWords(
                    *(np.concatenate([getattr(first, n), getattr(second, n)]) for n in ("readable", "numbers")),
                    pa.concat_arrays([first.groups, second.groups]),
                    *(np.concatenate([getattr(first, n), getattr(second, n)]) for n in ("pair", "times")),
                    np.concatenate([first.bounds, first.bounds[-1] + second.bounds[1:]]),
                )
            none = np.zeros(0, np.int64)
            return AlignedWords(np.zeros(1, bool), np.zeros((1, 4), np.int64), pa.array([""], pa.large_string()), none, none, np.zeros(2, np.int64))

        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        cuts = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        word_of = np.searchsorted(np.cumsum([len(w.encode()) for w in words]), cuts)
        numbers = np.stack([np.bincount(word_of, size, len(words)) for size in (size_a, size_b, np.ones(len(cuts)), size_a * size_b)], axis=1).astype(np.int64)
        pair, times, owner = self._links(a, b, size_a, size_b)
        bounds = np.searchsorted(word_of[owner], np.arange(len(words) + 1))
        return AlignedWords(np.ones(len(words), bool), numbers, self._groups_as_text(a, b, group_a, group_b, word_of, len(words)), pair, times, bounds)

    @staticmethod
    def _links(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Linked ids with how often, and the group of each link, in order of groups."""
        first_a, first_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
        small = size_a * size_b < LARGE_GROUP
        group = np.repeat(np.arange(len(size_a)), np.where(small, size_a, 0))
        left = _runs(first_a[small], size_a[small])
        pairs = [np.repeat(a[left] << 16, size_b[group]) + b[_runs(first_b[group], size_b[group])]]
        times, owner = [np.ones(len(pairs[0]), np.int64)], [np.repeat(group, size_b[group])]
        for g in np.flatnonzero(~small):
            ids_a, n_a = np.unique(a[first_a[g] : first_a[g] + size_a[g]], return_counts=True)
            ids_b, n_b = np.unique(b[first_b[g] : first_b[g] + size_b[g]], return_counts=True)
            pairs.append(np.add.outer(ids_a << 16, ids_b).ravel())
            times.append(np.multiply.outer(n_a, n_b).ravel())
            owner.append(np.full(len(pairs[-1]), g))
        order = np.argsort(np.concatenate(owner), kind="stable")
        return np.concatenate(pairs)[order], np.concatenate(times)[order], np.concatenate(owner)[order]

    def _groups_as_text(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, word_of: np.ndarray, words: int) -> pa.Array:
        """Each word's groups as a1,a2|b1;a3|b2; with a closing semicolon."""
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        ids, side = np.concatenate([a, b])[order], np.repeat([0, 1], [len(a), len(b)])[order]
        group = np.concatenate([group_a, group_b])[order]
        length = self.n_digits[ids] + 1
        out = self.digits[ids][np.arange(6) < length[:, None]]
        last = np.append((side[1:] != side[:-1]) | (group[1:] != group[:-1]), True)
        out[np.cumsum(length) - 1] = np.where(last, np.where(side == 0, ord("|"), ord(";")), ord(","))
        ends = np.cumsum(np.bincount(word_of[group], length, words)).astype(np.int64)
        return pa.LargeStringArray.from_buffers(words, pa.py_buffer(np.concatenate([[0], ends])), pa.py_buffer(out))


@cache
def alignment(path_a: str, path_b: str) -> Alignment:
    """The two tokenizers, loaded once per Python worker."""
    return Alignment(path_a, path_b)


def _align_block(block: pa.RecordBatch, number: int, both: Alignment) -> pa.RecordBatch:
    known: dict[str, int] = {}
    codes = array("q")
    bounds = [0]
    for text in block.column("text"):
        text = text.as_py()
        if text:
            codes.extend([known.setdefault(word, len(known)) for word in _BETWEEN_WORDS.split(text)])
        bounds.append(len(codes))
    rows, code, bounds = block.num_rows, np.frombuffer(codes, np.int64), np.array(bounds)
    doc = np.repeat(np.arange(rows), np.diff(bounds))
    if known:
        words = both.align([" " + word for word in known])
    else:
        words = AlignedWords(np.zeros(0, bool), np.zeros((0, 4), np.int64), pa.array([], pa.large_string()), code, code, np.zeros(1, np.int64))
    unreadable = np.bincount(doc[~words.readable[code]], minlength=rows) > 0
    kept = ~unreadable[doc]
    code, doc = code[kept], doc[kept]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=rows))])
    numbers = np.stack([np.diff(np.append(0, np.cumsum(own[code]))[bounds]) for own in words.numbers.T], axis=1)

    # Pairs of ids with the same bytes go by the id of A, the others by their place among the block's pairs.
    vocabulary = len(both.identity)
    first = words.pair >> 16
    regular = both.identity[first] == words.pair & 0xFFFF
    pairs, place = np.unique(words.pair[~regular], return_inverse=True)
    link = first.copy()
    link[~regular] = vocabulary + place
    digest: list[str] = []
    docs = np.zeros(vocabulary + len(pairs), np.int64)
    while len(digest) < rows:
        first = len(digest)
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + RUN_WORDS, side="right")) - 1)
        run = slice(bounds[first], bounds[last])
        groups = pa.ListArray.from_arrays((bounds[first : last + 1] - bounds[first]).astype(np.int32), words.groups.take(pa.array(code[run])))
        texts = pc.binary_join(groups, pa.scalar("", pa.large_string()))
        digest += [hashlib.sha256(t.as_buffer()[:-1]).hexdigest() if n else "" for t, n in zip(texts, numbers[first:last, 0], strict=True)]
        held = _distinct(doc[run] * len(words.readable) + code[run])  # each word once per document
        owner, word = np.divmod(held, max(1, len(words.readable)))
        count = np.diff(words.bounds)[word]
        each = _distinct(np.repeat(owner, count) * len(docs) + link[_runs(words.bounds[:-1][word], count)])
        docs += np.bincount(each % len(docs), minlength=len(docs))
    found = np.flatnonzero(docs[:vocabulary])
    row = {
        "block": number, "doc_id": block.column("doc_id"), "n_a": numbers[:, 0], "n_b": numbers[:, 1], "n_groups": numbers[:, 2], "n_links": numbers[:, 3], "digest": digest,
        "words": code, "word_bounds": bounds, "links": link, "times": words.times, "link_bounds": words.bounds,
        "regular": found, "regular_docs": docs[found], "pairs": pairs, "pair_docs": docs[vocabulary:],
    }
    kinds = {"long": pa.int64(), "array<long>": pa.int64(), "array<int>": pa.int32(), "array<string>": pa.string()}
    columns = []
    for field in BLOCKS.split(", "):
        name, kind = field.split()
        values = pa.array([row[name]], kinds[kind]) if name == "block" else pa.array(row[name]).cast(kinds[kind])
        columns.append(values if name == "block" else pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
    return pa.RecordBatch.from_arrays(columns, list(row))


def _align_blocks(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in blocks_of(batch, "text", BLOCK_BYTES):
                yield _align_block(block, number, alignment(path_a, path_b))
                release_memory()
                number += 1

    return docs.select("doc_id", "text").mapInArrow(then_release(align), BLOCKS)


def _sum_links(blocks: DataFrame, same: np.ndarray, best: np.ndarray) -> DataFrame:
    """Per document the sum of its links' counts, and the links whose count is the highest of their id of A.

    same and best hold, for each id of A, the count of the pair with the same bytes and the highest count.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: column[k] for name, column in zip(batch.schema.names, batch.columns, strict=True)}
                values = {name: row[name].values.to_numpy() for name in ("words", "word_bounds", "links", "times", "link_bounds", "pairs")}
                own = np.zeros(len(values["pairs"]), np.int64)
                if row["counts"].is_valid:
                    place, count = (row["counts"].values.field(i).to_numpy() for i in (0, 1))
                    own[place] = count
                value = np.concatenate([same, own])
                is_best = np.concatenate([same == best, own == best[values["pairs"] >> 16]])
                totals = []
                for each in (is_best, value):
                    link = np.concatenate([[0], np.cumsum(each[values["links"]] * values["times"].astype(np.int64))])
                    word = np.diff(link[values["link_bounds"]])
                    totals.append(np.diff(np.concatenate([[0], np.cumsum(word[values["words"]])])[values["word_bounds"]]))
                columns = [row[c].values for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")] + [pa.array(t) for t in totals] + [row["digest"].values]
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in RESULT.split(", ")])

    return blocks.mapInArrow(then_release(sums), RESULT)


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Every row of docs with how its tokens of A and of B align, and how usual its links are in the corpus.

    docs needs doc_id (long) and text. A encodes the text after a space, B the
    text, to which it adds the space itself. Returns doc_id, n_a, n_b, n_groups,
    n_links (pairs of tokens that share a group), n_best (links whose pair of ids
    is held by most documents among those of its id of A, ties included),
    count_sum (documents that hold a link's pair, summed over links) and
    groups_sha256. Null and empty texts, and those that a tokenizer does not give
    back byte by byte, have zeros and an empty digest. Repeated rows count each,
    as rows without doc_id do. An empty table gives an empty result. A very long
    text forms a block of its own.
    """
    stage = Stage(docs.sparkSession, "token-alignment")
    blocks = stage.keep(_align_blocks(docs, path_a, path_b), "blocks")
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("place", "held")).select("block", "place", "held.*")
    counts = stage.keep(pairs.groupBy("pairs").agg(F.sum("pair_docs").alias("count")), "counts")

    # Vectors as long as the vocabulary of A, whatever the size of the corpus.
    vocabulary = len(alignment(path_a, path_b).identity)
    same, best = np.zeros(vocabulary, np.int64), np.zeros(vocabulary, np.int64)
    regular = blocks.select(F.explode(F.arrays_zip("regular", "regular_docs")).alias("held")).select("held.*")
    for a, n in regular.groupBy("regular").agg(F.sum("regular_docs")).collect():
        same[a] = n
    for a, n in counts.groupBy(F.shiftright("pairs", 16).alias("a")).agg(F.max("count")).collect():
        best[a] = n

    known = pairs.select("block", "place", "pairs").join(counts, "pairs").groupBy("block").agg(F.collect_list(F.struct("place", "count")).alias("counts"))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "digest", "words", "word_bounds", "links", "times", "link_bounds", "pairs", "counts"]
    return _sum_links(blocks.join(known, "block", "left").select(columns), same, np.maximum(same, best))
