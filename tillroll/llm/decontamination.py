"""Benchmark decontamination: find test items in training texts, also edited ones.

Every three words in a row of a test item are a seed that leads to passages of the
training texts; a Smith-Waterman alignment of words then tells a copy, whole or
edited, from a chance hit. Words are compared without case and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.memory import then_release
from tillroll.llm.storage import Stage, drop_documents
from tillroll.llm.words import SMALL_BLOCK, Words, blocks_of, find_words, window_hashes, windows_within_texts

SEED_WORDS = 3
#: Alignment score per word of the item from which a passage counts as a copy.
LEAST_SCORE = 0.5
MISMATCH = GAP = 0.5
#: Test items searched for in one pass over the texts; more items take more passes.
ITEMS_PER_PASS = 20_000
#: Pairs of a seed in a text and an item that holds it, looked at together; a single text may have more.
HITS_AT_ONCE = 1_000_000
#: Passages aligned at once, and the words in them with padding.
ALIGNED_AT_ONCE = 2_000
WORDS_AT_ONCE = 1_000_000


@dataclass
class Items:
    """Test items as word hashes, and their n-grams."""

    ids: np.ndarray
    first: np.ndarray
    words: np.ndarray
    gram: np.ndarray  # hash of each n-gram, ascending
    item: np.ndarray  # its item
    place: np.ndarray  # its first word in the item


def read_items(rows: list[tuple[int, str]]) -> Items:
    words = find_words(pa.array([text for _, text in rows], pa.string()), lower=True, plain=True)
    own = windows_within_texts(words.first, SEED_WORDS)
    gram = window_hashes(words.hashes, SEED_WORDS)[own]
    item = words.text_of_word()[own]
    order = np.argsort(gram, kind="stable")
    return Items(np.array([i for i, _ in rows], np.int64), words.first, words.hashes, gram[order], item[order], (own - words.first[item])[order])


def _grams(block: pa.RecordBatch, wanted: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of a block, the positions of wanted n-grams, and which of the ascending wanted ones each is."""
    words = find_words(block.column("text"), lower=True, plain=True)
    own = windows_within_texts(words.first, SEED_WORDS)
    gram = window_hashes(words.hashes, SEED_WORDS)[own]
    place = np.minimum(np.searchsorted(wanted, gram), len(wanted) - 1)
    hit = wanted[place] == gram
    return words, own[hit], place[hit]


def shared_words(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Words of each row of items that the same row of passages holds anywhere: no alignment of the two scores more.

    Rows are padded as for align.
    """
    count = np.zeros(len(items), np.int64)
    for k in range(items.shape[1]):
        count += (passages == items[:, k : k + 1]).any(axis=1)
    return count


def align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Local alignment of each row of items with the same row of passages: the best score that ends after each word of the passage.

    Rows are word hashes padded with 0 (items) and 1 (passages); column 0 stands before the first word.
    """
    steps = GAP * np.arange(passages.shape[1] + 1)
    row = np.zeros((len(items), passages.shape[1] + 1))
    best = np.zeros_like(row)
    for k in range(items.shape[1]):
        now = np.zeros_like(row)
        np.maximum(row[:, :-1] + np.where(passages == items[:, k : k + 1], 1.0, -MISMATCH), row[:, 1:] - GAP, out=now[:, 1:])
        np.maximum(now, 0, out=now)
        row = np.maximum.accumulate(now + steps, axis=1) - steps  # gaps in the item: the best earlier cell less its distance
        np.maximum(best, row, out=best)
    return best


def middle_best(scores: np.ndarray) -> np.ndarray:
    """Column of the best score of each row; of equal ones the middle, so that many equal copies in a row are halved each time."""
    ties = scores == scores.max(axis=1, keepdims=True)
    return (np.cumsum(ties, axis=1) == (ties.sum(axis=1, keepdims=True) + 1) // 2).argmax(axis=1)


def _padded(words: np.ndarray, begin: np.ndarray, end: np.ndarray, fill: int, back: bool = False) -> np.ndarray:
    width = int((end - begin).max())
    place = np.arange(width)
    at = (end[:, None] - 1 - place) if back else (begin[:, None] + place)
    inside = place < (end - begin)[:, None]
    return np.where(inside, words[np.where(inside, at, 0)], np.uint64(fill))


def _passages(words: Words, own: np.ndarray, items: Items, gram: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches (text, item, begin, end) around the seeds found, merged where they meet."""
    length = np.diff(items.first)
    text, item = words.text_of_word()[own], items.item[gram]
    slack = length[item] // 4 + 2
    begin = np.maximum(own - items.place[gram] - slack, words.first[text])
    end = np.minimum(own - items.place[gram] + length[item] + slack, words.first[text + 1])
    order = np.lexsort((begin, item, text))
    text, item, begin, end = text[order], item[order], begin[order], end[order]
    new = np.concatenate([[True], (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (begin[1:] > end[:-1])])
    starts = np.flatnonzero(new)
    return text[starts], item[starts], begin[starts], np.maximum.reduceat(end, starts)


def _find_copies(items: Items, least: float):
    """A function from batches of doc_id and text to the copies found in them."""
    wanted, first, several = np.unique(items.gram, return_index=True, return_counts=True)
    length = np.diff(items.first)

    def stretches(words: Words, own: np.ndarray, which: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Stretches of some whole texts at a time, in groups of alike widths."""
        times = several[which]  # items can share an n-gram
        text = words.text_of_word()[own]
        pairs = np.concatenate([[0], np.cumsum(times)])
        bounds = np.append(np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]])), len(text))
        at = 0
        while at < len(bounds) - 1:
            to = max(at + 1, int(np.searchsorted(pairs[bounds], pairs[bounds[at]] + HITS_AT_ONCE, side="right")) - 1)
            hits = slice(bounds[at], bounds[to])
            ends = np.cumsum(times[hits])
            gram = np.repeat(first[which[hits]] - (ends - times[hits]), times[hits]) + np.arange(ends[-1])
            found = _passages(words, np.repeat(own[hits], times[hits]), items, gram)
            width = found[3] - found[2]
            order = np.argsort(-width)
            row = 0
            while row < len(order):
                rows = min(ALIGNED_AT_ONCE, max(1, WORDS_AT_ONCE // int(width[order[row]])))
                yield tuple(x[order[row : row + rows]] for x in found)
                row += rows
            at = to

    def copies(words: Words, text: np.ndarray, item: np.ndarray, begin: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Copies (text, item, start, stop, score) in the stretches: the best of each, then those in what is left on both sides of it."""
        while len(text):
            copied, passages = _padded(items.words, items.first[item], items.first[item + 1], 0), _padded(words.hashes, begin, end, 1)
            likely = np.flatnonzero(shared_words(copied, passages) >= least * length[item])
            if not len(likely):
                return
            scores = align(copied[likely], passages[likely])
            score, stop = scores.max(axis=1), begin[likely] + middle_best(scores)
            good = score >= least * length[item[likely]]
            text, item, begin, end = (x[likely][good] for x in (text, item, begin, end))
            score, stop = score[good], stop[good]
            if not len(text):
                return
            # The same alignment backwards ends where the copy begins.
            back = align(_padded(items.words, items.first[item], items.first[item + 1], 0, True), _padded(words.hashes, begin, stop, 1, True))
            start = stop - back.argmax(axis=1)
            yield text, item, start, stop, score
            text, item = np.tile(text, 2), np.tile(item, 2)
            begin, end = np.concatenate([begin, stop]), np.concatenate([start, end])
            wide = end - begin >= np.maximum(least * length[item], 1)
            text, item, begin, end = text[wide], item[wide], begin[wide], end[wide]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks_of(batch, "text", SMALL_BLOCK):
                words, own, which = _grams(block, wanted)
                if not len(own):
                    continue
                for stretch in stretches(words, own, which):
                    for text, item, start, stop, score in copies(words, *stretch):
                        passage = [bytes(words.data[words.start[a] : words.end[b - 1]]).decode() for a, b in zip(start, stop, strict=True)]
                        yield pa.RecordBatch.from_arrays(
                            [block.column("doc_id").take(pa.array(text)), pa.array(items.ids[item]), pa.array(score / length[item]), pa.array(start - words.first[text]), pa.array(stop - start), pa.array(passage, pa.string())],
                            ["doc_id", "item_id", "score", "first_word", "n_words", "passage"],
                        )

    return find


COPIES = "doc_id long, item_id long, score double, first_word long, n_words long, passage string"


def find_test_items(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """Passages of docs that copy a test item, whole or edited.

    docs needs doc_id (long) and text, benchmark item_id (long) and text. Returns
    one row per passage, however close to the next: doc_id, item_id, score (alignment score per word of the
    item, 1 for a full copy), first_word, n_words and the passage itself. Null
    texts hold nothing; items of fewer than three words are not searched for, and
    a copy is found if it keeps any three words of its item in a row; equal items
    are all reported. Passages of a row without doc_id have none; repeated
    rows each report theirs.
    """
    spark = docs.sparkSession
    count = benchmark.count()
    passes = -(-count // ITEMS_PER_PASS)
    found = spark.createDataFrame([], COPIES)
    for k in range(passes):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k) if passes > 1 else benchmark
        items = read_items([(r.item_id, r.text) for r in own.where("item_id is not null").select("item_id", "text").distinct().collect()])
        if not len(items.gram):
            continue
        copies = docs.select("doc_id", "text").mapInArrow(then_release(_find_copies(items, least)), COPIES)
        found = copies if k == 0 else found.unionByName(copies)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """The documents that hold no copy of a test item, with all their columns. Rows without doc_id stay."""
    return drop_documents(docs, find_test_items(docs, benchmark, least), Stage(docs.sparkSession, "decontamination"))
