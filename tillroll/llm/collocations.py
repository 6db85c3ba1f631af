"""Phrases whose words occur together more often than by chance, per language.

Texts are cut into shards of about equally many words. Each shard gets an
FM-index over word codes in both directions, and phrases are grown from both
ends by extending their intervals in it. Only pairs that are frequent in the
whole corpus can be part of longer phrases. Most pairs are rare, and there are
nearly as many as words, so shards first exchange short hashes of them with
their counts and learn which of their pairs may be frequent. A shared hash only
lets a rare pair through: phrases are then counted by their words.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.memory import then_release
from tillroll.llm.storage import Stage
from tillroll.llm.words import blocks_of, find_words, mix, text_bytes

#: Words of the longest phrase.
LONGEST = 5
#: Occurrences of a phrase, and phrases reported per language.
LEAST_COUNT = 100
REPORTED = 2000
#: Words from which on a shard is closed.
SHARD_WORDS = 1_000_000
#: Words whose pairs are summed in one task at most.
SUMMED_WORDS = 3_000_000
#: Tasks that rank the phrases of one language before the last ranking.
SLICES = 64

SHARDS = "shard long, lang string, words array<string>, counts array<long>, codes array<int>"
PAIRS = "part int, shard long, pairs array<int>, counts array<int>"
PHRASES = "lang string, phrase string, n long"

_GAP, _BREAK = np.zeros(256, bool), np.zeros(256, bool)
_BREAK[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_GAP[[ord(c) for c in " \t"]] = True
_GAP |= _BREAK


def _words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, A-Z in lower case, and which of them begin a piece."""
    together = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts.fill_null("").cast(pa.string()))
    data, _ = text_bytes(pc.ascii_lower(pc.binary_join(together, "\n")))
    word = ~_GAP[data]
    edge = np.flatnonzero(np.diff(word, prepend=False, append=False))
    start, end = edge[0::2], edge[1::2]
    breaks = np.concatenate([[0], np.cumsum(_BREAK[data])])[start]
    offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data[word]))
    return words, np.diff(breaks, prepend=-1) > 0


def _shard(number: int, lang: str, parts: list[tuple[pa.Array, np.ndarray]]) -> tuple:
    """A shard's distinct words with their counts, and the codes of all its words: from 1, with 0 around each piece."""
    coded = pa.chunked_array([words for words, _ in parts]).combine_chunks().dictionary_encode()
    codes, first = coded.indices.to_numpy(), np.concatenate([f for _, f in parts])
    places = np.arange(len(codes)) + np.cumsum(first)
    out = np.zeros(len(codes) + int(first.sum()) + 1, np.int32)
    out[places] = codes + 1
    return number, lang, coded.dictionary, np.bincount(codes, minlength=len(coded.dictionary)), out


def _cut_into_shards(batches: Iterator[pa.RecordBatch], shard_words: int) -> Iterator[pa.RecordBatch]:
    number, held, parts = TaskContext.get().partitionId() << 32, 0, defaultdict(list)

    def close() -> Iterator[pa.RecordBatch]:
        nonlocal number, held
        for lang, own in parts.items():
            if sum(len(words) for words, _ in own):
                yield _batch([_shard(number, lang, own)], SHARDS)
                number += 1
        parts.clear()
        held = 0

    for batch in batches:
        for block in blocks_of(batch, "text"):
            for lang in pc.unique(block.column("lang")):
                own = block.filter(pc.equal(block.column("lang"), lang)).column("text")
                parts[lang.as_py()].append(_words_of(own))
                held += len(parts[lang.as_py()][-1][0])
            if held >= shard_words:
                yield from close()
    yield from close()


_ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows of plain values, numpy arrays and Arrow arrays as a batch of a Spark schema."""
    names, kinds = zip(*(field.split() for field in schema.split(", ")), strict=True)
    columns = []
    for kind, values in zip(kinds, zip(*rows, strict=True), strict=True):
        if kind.startswith("array"):
            own = [v if isinstance(v, pa.Array) else pa.array(v) for v in values]
            offsets = np.concatenate([[0], np.cumsum([len(v) for v in own])]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(offsets, pa.concat_arrays([v.cast(_ARROW[kind].value_type) for v in own])))
        else:
            columns.append(pa.array(values, _ARROW[kind]))
    return pa.RecordBatch.from_arrays(columns, list(names))


class TwoWayIndex:
    """FM-index of a sequence of codes and of its mirror image.

    A phrase is an interval of the sorted suffixes of the sequence (from place
    on) and one of equal size for its mirror image (from mirror on). Extending
    it on one side finds all its neighbours there at once and keeps both.
    """

    def __init__(self, forward: np.ndarray, backward: np.ndarray):
        self.before = [forward, backward]
        self.follow = []
        for symbols in self.before:
            order = np.argsort(symbols, kind="stable")
            step = np.empty(len(order), np.int32)
            step[order] = np.arange(len(order), dtype=np.int32)
            self.follow.append(step)

    @staticmethod
    def symbols_before(codes: np.ndarray, longest: int) -> np.ndarray:
        """The transform of a sequence: the code before each suffix, suffixes sorted as far as phrases of up to longest words need it."""
        rank, order, compared = codes.astype(np.int64), np.argsort(codes), 1
        while compared < longest - 1:
            key = rank * (int(rank.max()) + 1)
            key[:-compared] += rank[compared:]
            order = np.argsort(key)
            key = key[order]
            rank[order] = np.cumsum(np.append(False, key[1:] != key[:-1]))
            compared *= 2
        return codes[order - 1]

    def extend(self, place: np.ndarray, mirror: np.ndarray, n: np.ndarray, side: int) -> tuple[np.ndarray, ...]:
        """All phrases one word longer, at the front (side 0) or the end (side 1): parent, word, place, mirror and count of each."""
        own, other = (place, mirror) if side == 0 else (mirror, place)
        ends = np.cumsum(n)
        parent = np.repeat(np.arange(len(n), dtype=np.int32), n)
        inside = np.arange(len(parent), dtype=np.int32) + np.repeat((own - (ends - n)).astype(np.int32), n)
        word = self.before[side][inside]
        order = np.lexsort([word, parent])
        parent, word, inside = parent[order], word[order], inside[order]
        new = np.flatnonzero(np.concatenate([[True], (parent[1:] != parent[:-1]) | (word[1:] != word[:-1])])) if len(order) else order
        count = np.diff(np.append(new, len(order)))
        parent, word = parent[new], word[new]
        longer = self.follow[side][inside[new]]
        # In the other direction, neighbours of smaller codes come first.
        shifted = other[parent] + new - (ends - n)[parent]
        real = word > 0
        found = (longer, shifted) if side == 0 else (shifted, longer)
        return parent[real], word[real].astype(np.int64), found[0][real], found[1][real], count[real]

    def grow(self, place: np.ndarray, mirror: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
        """Phrases one word longer that begin and end with a given phrase, from phrases of one length."""
        parent, word, start, end, count = self.extend(place, mirror, n, 0)
        known = np.isin(start, self.extend(place, mirror, n, 1)[2])
        return parent[known], word[known], start[known], end[known], count[known]


def _grow_pairs(row: dict) -> tuple[TwoWayIndex, np.ndarray, tuple[np.ndarray, ...]]:
    """A shard's index, the hashes of its word pairs, and parent, word and intervals of each pair."""
    codes = row["codes"].values.to_numpy()
    index = TwoWayIndex(*(TwoWayIndex.symbols_before(side, LONGEST) for side in (codes, codes[::-1])))
    counts = np.bincount(codes)
    place = np.cumsum(counts)[:-1]
    parent, word, *intervals = index.extend(place, place, counts[1:], 0)
    hashes = find_words(row["words"].values).hashes
    lang = np.uint64(zlib.crc32(row["lang"].as_py().encode()))
    return index, mix(mix(hashes[word - 1] + lang) + hashes[parent]), (parent, word, *intervals)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield {name: batch.column(name)[k] for name in batch.schema.names}


def _part_and_key(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The task that sums a pair, and the 32 bits that tell it from others there."""
    return (hashes % np.uint64(parts)).astype(np.int64), (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _deal_pairs(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Each shard's pairs with their counts, dealt to the tasks that sum them."""
    for row in _rows(batches):
        _, hashes, (*_, n) = _grow_pairs(row)
        part, key = _part_and_key(hashes, parts)
        order = np.argsort(part)
        bounds = np.searchsorted(part[order], np.arange(parts + 1))
        own = [(k, row["shard"].as_py(), key[order[a:b]], n[order[a:b]]) for k, (a, b) in enumerate(pairwise(bounds)) if b > a]
        if own:
            yield _batch(own, PAIRS)


def _sum_pairs(table: pa.Table, least: int) -> pa.Table:
    """Of one part's pairs, those of each shard that may be frequent."""
    table = table.combine_chunks()
    lists = table["pairs"].chunk(0)
    pairs, counts = lists.flatten().to_numpy(), table["counts"].chunk(0).flatten().to_numpy()
    order = np.argsort(pairs)
    new = np.flatnonzero(np.append(True, np.diff(pairs[order]) != 0))
    frequent = pairs[order[new]][np.add.reduceat(counts[order].astype(np.int64), new) >= least]
    held = np.isin(pairs, frequent)
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    part = table["part"][0].as_py()
    own = [(part, shard, pairs[a:b][held[a:b]], []) for shard, (a, b) in zip(table["shard"].to_pylist(), pairwise(bounds), strict=True)]
    return pa.Table.from_batches([_batch(own, PAIRS)])


def _grow_phrases(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Phrases of two words or more of each shard, grown from the pairs that may be frequent."""
    for row in _rows(batches):
        index, hashes, found = _grow_pairs(row)
        part, key = _part_and_key(hashes, parts)
        chosen = row["chosen"].values
        keys = chosen.field("pairs")
        known = np.repeat(chosen.field("part").to_numpy().astype(np.int64), keys.value_lengths().to_numpy()) << 32
        frequent = np.isin(part << 32 | key.view(np.uint32), known | keys.flatten().to_numpy().view(np.uint32))
        parent, word, place, mirror, n = (x[frequent] for x in found)
        words = row["words"].values
        phrases = words.take(pa.array(parent))
        for size in range(2, LONGEST + 1):
            phrases = pc.binary_join_element_wise(words.take(pa.array(word - 1)), phrases, " ")
            yield pa.RecordBatch.from_arrays([pa.repeat(row["lang"], len(phrases)), phrases, pa.array(n)], ["lang", "phrase", "n"])
            if size < LONGEST:
                parent, word, place, mirror, n = index.grow(place, mirror, n)
                phrases = phrases.take(pa.array(parent))


def count_phrases(docs: DataFrame, least: int, stage: Stage, shard_words: int = SHARD_WORDS) -> tuple[DataFrame, DataFrame]:
    """Occurrences of all frequent phrases of up to LONGEST words (lang, phrase, words, n), and all words per language (lang, total)."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    shards = stage.keep(texts.mapInArrow(then_release(lambda batches: _cut_into_shards(batches, shard_words)), SHARDS), "shards")
    all_words = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    totals = stage.keep(shards.groupBy("lang").agg(F.sum(all_words).alias("total")), "totals")
    parts = 1 + (totals.agg(F.sum("total")).first()[0] or 0) // SUMMED_WORDS

    dealt = shards.mapInArrow(then_release(lambda batches: _deal_pairs(batches, parts)), PAIRS)
    chosen = dealt.groupBy("part").applyInArrow(lambda table: _sum_pairs(table, least), PAIRS).where(F.size("pairs") > 0)
    own = stage.keep(chosen.groupBy("shard").agg(F.collect_list(F.struct("part", "pairs")).alias("chosen")), "chosen")
    phrases = shards.join(own, "shard").mapInArrow(then_release(lambda batches: _grow_phrases(batches, parts)), PHRASES)
    words = shards.select("lang", F.explode(F.arrays_zip(F.col("words").alias("phrase"), F.col("counts").alias("n"))).alias("word")).select("lang", "word.*")
    summed = phrases.unionByName(words).groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return stage.keep(summed.select("lang", "phrase", F.size(F.split("phrase", " ")).alias("words"), "n"), "phrases"), totals


def _without_contained(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more that occur outside every longer one.

    If a longer phrase occurs as often, so does one that is longer by one word.
    """
    parts = F.split("phrase", " ")
    shorter = F.array(F.slice(parts, 1, F.col("words") - 1), F.slice(parts, 2, F.col("words") - 1))
    inside = phrases.where("words > 2").select("lang", "n", F.explode(shorter).alias("part"))
    covered = inside.select("lang", F.array_join("part", " ").alias("phrase"), "n").distinct()
    return phrases.where("words > 1").join(covered, ["lang", "phrase", "n"], "left_anti")


def _scored(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with the cut after which its two parts meet least above chance."""
    parts, size = F.split("phrase", " "), F.col("words")
    cuts = phrases.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.array_join(F.slice(parts, 1, F.col("k")), " "), "rest": F.array_join(F.slice(parts, F.col("k") + 1, size), " ")})
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    # The products pass 64 bits; the quotient does not.
    together = F.col("a").cast("decimal(18,0)") * (F.lit(1000) * F.col("total")).cast("decimal(19,0)")
    score = F.call_function("div", together, F.col("l").cast("decimal(18,0)") * F.col("r").cast("decimal(19,0)"))
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(totals, "lang").withColumn("score", score)
    least = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return scored.groupBy("lang", "phrase", "a", "total").agg(least).select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def mine_collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = REPORTED, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The phrases of two to LONGEST words with the highest scores of each language.

    docs needs lang and text. Words are what lies between spaces and tabs, A-Z in
    lower case; a phrase does not cross a line end or one of .,;:!? and occurs
    `least` times or more. Its score is 1000 times how much more often its parts
    meet than by chance, at the cut where that is least. Phrases that only occur
    inside a longer one are left out.

    Returns lang, rank, phrase, a (its occurrences), l and r (those of the two
    parts), n (words of the language) and score, the first `most` per language;
    ties go by occurrences, then by phrase. A null lang counts as `und`, a null
    text as empty. Repeated rows count each. Without a frequent phrase, and for
    an empty table, there are no rows. Very long texts form shards of their own.
    """
    stage = Stage(docs.sparkSession, "collocations")
    counts, totals = count_phrases(docs, least, stage, shard_words)
    scored = stage.keep(_scored(_without_contained(counts), counts, totals), "scored")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    piece = F.pmod(F.hash("phrase"), F.lit(SLICES)).alias("piece")
    first = scored.select("*", F.row_number().over(Window.partitionBy("lang", piece).orderBy(*order)).alias("rank")).where(F.col("rank") <= most)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
