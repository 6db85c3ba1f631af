"""Near-duplicate documents: an exact Jaccard join on word n-grams by T-occurrence search.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more. The search for links is exact:

1. Documents with equal sets are represented by one of them.
2. A link needs three quarters of a document's shingles in the other one.
   Counting, for a fixed part of each set, the shingles that any other set
   also holds removes most documents without comparing pairs.
3. Of the rest, documents that share one of their rarest shingles fall into one
   block; no link crosses blocks.
4. Each block is searched with DivideSkip: the short inverted lists of a
   document's shingles are merged, the long ones are only probed for the
   documents found in the short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.components import connected_components
from tillroll.llm.memory import then_release
from tillroll.llm.storage import Stage
from tillroll.llm.words import SMALL_BLOCK, blocks_of, find_words, mix, window_hashes, windows_within_texts

SHINGLE_WORDS = 5
#: Shingles in one inverted index; larger blocks are cut into several indexes.
INDEX_SHINGLES = 4_000_000

_SHORT = np.uint64(0xA24BAED4963EE407)


def least_overlap(size):
    """Shingles that a set of this size must share with any set it links with."""
    return -(-3 * size // 4)


def _part(size):
    """Shingles in the fixed part of each set that are looked up.

    Among the first size - least_overlap(size) + k shingles in any fixed order,
    two linked sets share k at least; k is an eighth of the set.
    """
    return np.minimum(size, size - least_overlap(size) + np.maximum(1, size // 8))


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Set size per text, and all sets' hashes, text by text and ascending.

    A text of fewer than width words has its whole sequence as one shingle; a
    text without words has the empty set.
    """
    words = find_words(texts, lower=True)
    count = np.diff(words.first)
    hashes = window_hashes(words.hashes, width)[windows_within_texts(words.first, width)]
    bounds = np.concatenate([[0], np.cumsum(np.maximum(count - width + 1, 0))])
    short = np.flatnonzero((count > 0) & (count < width))
    if len(short):
        whole = np.array([_sequence_hash(words.hashes[words.first[i] : words.first[i + 1]]) for i in short], np.uint64)
        hashes = np.insert(hashes, bounds[short], whole)
        bounds = np.concatenate([[0], np.cumsum(np.where(count < width, count > 0, count - width + 1))])
    for i in range(len(count)):
        hashes[bounds[i] : bounds[i + 1]].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[bounds[:-1][np.diff(bounds) > 0]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])[bounds]
    return np.diff(kept), hashes[fresh]


def _sequence_hash(words: np.ndarray) -> np.uint64:
    value = np.full(1, len(words), np.uint64) * _SHORT
    for word in words:
        value = mix(value + word)
    return value[0]


def _set_keys(sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A 64-bit key per set: equal for equal sets."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + _SHORT), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block in blocks_of(batch, "text", SMALL_BLOCK):
            yield block.column("doc_id"), *shingle_sets(block.column("text"))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sizes, hashes in _blocks(batches):
        yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array(_set_keys(sizes, hashes))], ["doc_id", "n_shingles", "set_key"])


def _count_in_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each set's part: (shingle, set_key, seen).

    A shingle that several sets of this block hold is known to be shared: the
    sets get their count at once (a row with the set's key as shingle) and one
    row without a set tells the rest. So a shingle found everywhere costs a row
    per block, not per document.
    """
    for _, sizes, hashes in _blocks(batches):
        keys = _set_keys(sizes, hashes)
        first = np.cumsum(sizes) - sizes
        unique = np.zeros(len(sizes), bool)
        unique[np.unique(keys, return_index=True)[1]] = True
        length = np.where(unique, _part(sizes), 0)
        owner = np.repeat(np.arange(len(sizes)), length)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(length) - length, length)
        part = hashes[first[owner] + place].view(np.int64)
        order = np.argsort(part)
        part, owner = part[order], owner[order]
        same = part[1:] == part[:-1]
        shared = np.zeros(len(part), bool)
        shared[1:] |= same
        shared[:-1] |= same
        seen = np.bincount(owner[shared], minlength=len(sizes))
        told = np.unique(part[shared])
        sets = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([part[~shared], told, keys[sets]])),
                pa.array(np.concatenate([keys[owner[~shared]], np.zeros(len(told), np.int64), keys[sets]])),
                pa.array(np.concatenate([np.zeros((~shared).sum(), np.int32), np.full(len(told), -1, np.int32), seen[sets].astype(np.int32)])),
            ],
            ["shingle", "set_key", "seen"],
        )


def _count_across_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row (set_key, seen) for each shared shingle of a set, from the rows that _count_in_block dealt by shingle."""
    table = pa.Table.from_batches(list(batches), pa.schema([("shingle", pa.int64()), ("set_key", pa.int64()), ("seen", pa.int32())]))
    shingle, key, seen = (table.column(c).to_numpy() for c in table.column_names)
    known = seen > 0
    order = np.argsort(shingle[~known])
    s, k, told = shingle[~known][order], key[~known][order], seen[~known][order] < 0
    start = np.flatnonzero(np.concatenate([np.ones(min(len(s), 1), bool), s[1:] != s[:-1]]))
    shared = np.zeros(0, np.int64)
    if len(start):
        several = (np.minimum.reduceat(k, start) != np.maximum.reduceat(k, start)) | np.logical_or.reduceat(told, start)
        shared = k[np.repeat(several, np.diff(np.append(start, len(s)))) & ~told]
    times = np.concatenate([seen[known].astype(np.int64), np.ones(len(shared), np.int64)])
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([key[known], shared])), pa.array(times)], ["set_key", "seen"])


def _keep_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sizes, hashes in _blocks(batches):
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64)))], ["doc_id", "shingles"])


def ngram_jaccard_join(docs: DataFrame) -> DataFrame:
    """Classes of near-duplicate documents.

    docs needs doc_id (long) and text; other columns are ignored. Returns per
    row doc_id, n_shingles, component_id (the smallest doc_id reachable by
    links) and n_links (rows it links with, copies and repeated rows included).
    A null or empty text has no shingles and links with nothing. A row without
    doc_id links with nothing either and has no component_id. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    stage = Stage(spark, "ngram-join")
    docs = docs.select("doc_id", "text")
    sets = stage.keep(docs.mapInArrow(then_release(_describe), "doc_id long, n_shingles long, set_key long"), "sets")
    named = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    copies = stage.keep(
        sets.where(named).groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")),
        "copies",
    )
    found = _linked_sets(docs, copies, stage)
    by_set = copies.join(found, "doc_id", "left").select(
        "set_key", F.coalesce("component_id", "doc_id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    alone = sets.where(~named).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    joined = sets.where(named).join(by_set, "set_key").select("doc_id", "n_shingles", "component_id", "n_links")
    return joined.unionByName(alone)


def _linked_sets(docs: DataFrame, copies: DataFrame, stage: Stage) -> DataFrame:
    """Component and number of linked documents of each represented set that links with another set."""
    counted = docs.mapInArrow(then_release(_count_in_block), "shingle long, set_key long, seen int")
    seen = (
        counted.repartition("shingle")
        .mapInArrow(then_release(_count_across_blocks), "set_key long, seen long")
        .groupBy("set_key")
        .agg(F.sum("seen").alias("seen"))
    )
    likely = copies.join(seen, "set_key").where(F.col("seen") >= F.greatest(F.lit(1), F.floor(F.col("n_shingles") * 3 / 32)))
    sets = stage.keep(docs.join(likely.select("doc_id"), "doc_id").mapInArrow(then_release(_keep_sets), "doc_id long, shingles array<long>"), "likely")

    blocks = connected_components(_rare_neighbours(sets), stage).select(F.col("node").alias("doc_id"), F.col("component").alias("block"))
    members = sets.join(blocks, "doc_id").join(copies.select("doc_id", "copies"), "doc_id")
    dealt = _deal_to_indexes(members, stage)
    links = stage.keep(
        dealt.repartition("block", "part").sortWithinPartitions("block", "part", "guest", "doc_id").mapInArrow(then_release(_search), "a long, b long, links long"),
        "links",
    )
    components = connected_components(links.where("b is not null").select("a", "b"), stage)
    total = links.where("links is not null").groupBy("a").agg(F.sum("links").alias("links"))
    return components.join(total, F.col("node") == F.col("a")).select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"), "links")


def _rare_neighbours(sets: DataFrame) -> DataFrame:
    """Edges that join all documents sharing one of their rarest shingles.

    With shingles in order of frequency, two linked sets share one of their
    first size - least_overlap(size) + 1. Shingles of a single document come
    first in that order and need no row.
    """
    held = sets.select("doc_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    often = held.groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1")
    shared = held.join(often, "shingle")
    by_doc = Window.partitionBy("doc_id")
    first = F.col("size") - F.ceil(F.col("size") * 3 / 4) + 1
    rare = (
        shared.withColumn("place", F.row_number().over(by_doc.orderBy("held", "shingle")) + F.col("size") - F.count("*").over(by_doc))
        .where(F.col("place") <= first)
        .select("doc_id", "shingle")
    )
    centre = rare.groupBy("shingle").agg(F.min("doc_id").alias("b"))
    return rare.join(centre, "shingle").select(F.col("doc_id").alias("a"), "b")


def _deal_to_indexes(members: DataFrame, stage: Stage, most: int = INDEX_SHINGLES) -> DataFrame:
    """One row per document and inverted index it is searched in.

    A block of up to most shingles is one index. A larger one is cut by set size
    (steps of a third) and within a size at random; a document is then also a
    guest in every earlier index whose sets are within reach of its size.
    """
    members = members.withColumn("size", F.size("shingles"))
    whole = members.groupBy("block").agg(F.sum("size").alias("total")).where(F.col("total") > most).select("block")
    large = members.join(whole, "block", "left_semi").withColumn("step", F.floor(F.log(4 / 3, "size")).cast("int"))
    cuts = stage.keep(large.groupBy("block", "step").agg(F.ceil(F.sum("size") / most).cast("int").alias("cuts")), "cuts")
    columns = ["block", "part", "guest", "doc_id", "copies", "shingles"]
    small = members.join(whole, "block", "left_anti").select("block", F.lit(0).alias("part"), F.lit(False).alias("guest"), "doc_id", "copies", "shingles")

    def part(step: Column, cut: Column) -> Column:
        return step * 1_000_000 + cut

    own = large.join(cuts, ["block", "step"]).withColumn("own", part(F.col("step"), F.pmod(F.xxhash64("doc_id"), F.col("cuts")).cast("int")))
    at_home = own.select("block", F.col("own").alias("part"), F.lit(False).alias("guest"), "doc_id", "copies", "shingles")
    reach = cuts.select("block", F.col("step").alias("near"), F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("cut"))
    guests = (
        own.join(reach, "block")
        .where(F.col("near").between(F.col("step") - 2, F.col("step")))
        .withColumn("part", part(F.col("near"), F.col("cut")))
        .where("part < own")
        .select("block", "part", F.lit(True).alias("guest"), "doc_id", "copies", "shingles")
    )
    return small.select(*columns).unionByName(at_home).unionByName(guests)


class InvertedIndex:
    """Sorted lists of the sets that hold each shingle, searched with DivideSkip."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, sizes: np.ndarray, hashes: np.ndarray):
        self.ids, self.copies, self.sizes = ids, copies, sizes
        owner = np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(hashes, kind="stable")
        self.owner = owner[order]
        self.shingles, self.start, self.length = np.unique(hashes[order], return_index=True, return_counts=True)
        self.keys = np.repeat(np.arange(len(self.shingles)), self.length) * len(ids) + self.owner

    def linked(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of all sets whose Jaccard similarity with the given set is 0.75 or more."""
        lists = np.minimum(np.searchsorted(self.shingles, hashes), len(self.shingles) - 1)
        lists = lists[self.shingles[lists] == hashes]
        size = len(hashes)
        needed = int(least_overlap(size))
        if len(lists) < needed:
            return np.zeros(0, np.int64)
        lists = lists[np.argsort(self.length[lists], kind="stable")]
        skipped = int(needed / (0.01 * np.log2(self.length[lists[-1]] + 1) + 1))
        skipped = min(skipped, needed - 1)
        short, long = lists[: len(lists) - skipped], lists[len(lists) - skipped :]
        found, count = self._merge(short)
        found, count = found[count >= needed - skipped], count[count >= needed - skipped]
        fits = (self.sizes[found] >= needed) & (3 * self.sizes[found] <= 4 * size)
        found, count = found[fits], count[fits]
        if len(found) * len(long) * 4 > self.length[long].sum():  # probing would cost more than reading the lists
            more, times = self._merge(long)
            place = np.minimum(np.searchsorted(more, found), max(len(more) - 1, 0))
            if len(more):
                count = count + np.where(more[place] == found, times[place], 0)
        else:
            count = count + self._probe(long, found)
        union = size + self.sizes[found] - count
        return found[100 * count >= 75 * union]

    def _merge(self, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        length = self.length[lists]
        if not length.sum():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        ends = np.cumsum(length)
        count = np.bincount(self.owner[np.arange(ends[-1]) + np.repeat(self.start[lists] - (ends - length), length)], minlength=len(self.ids))
        found = np.flatnonzero(count)
        return found, count[found]

    def _probe(self, lists: np.ndarray, found: np.ndarray) -> np.ndarray:
        wanted = lists[:, None] * len(self.ids) + found[None, :]
        place = np.minimum(np.searchsorted(self.keys, wanted.ravel()), len(self.keys) - 1)
        return (self.keys[place] == wanted.ravel()).reshape(wanted.shape).sum(axis=0)


class _Forest:
    """Union-find over document ids; the smallest id is the root."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, node: int) -> int:
        while (up := self.parent.setdefault(node, node)) != node:
            self.parent[node] = self.parent[up]
            node = up
        return node

    def join(self, a: int, b: int) -> None:
        a, b = sorted((self.root(a), self.root(b)))
        self.parent[b] = a


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each index: rows (a, b) that connect linked documents, and rows (a, links) with the numbers of documents linked."""
    group, held, index = None, [], None
    before, before_hashes = None, np.zeros(0, np.int64)
    forest, links = _Forest(), {}

    def search(index: InvertedIndex, doc: int, copies: int, hashes: np.ndarray, at: int | None) -> None:
        for other in index.linked(hashes).tolist():
            if at is not None and (index.sizes[other], other) >= (len(hashes), at):
                continue  # both are in the index: the larger one finds the pair
            links[doc] = links.get(doc, 0) + int(index.copies[other])
            links[int(index.ids[other])] = links.get(int(index.ids[other]), 0) + copies
            forest.join(doc, int(index.ids[other]))

    def settle() -> InvertedIndex:
        ids, copies, sets = (list(x) for x in zip(*held, strict=True))
        made = InvertedIndex(np.array(ids), np.array(copies), np.array([len(s) for s in sets]), np.concatenate(sets))
        for at, (doc, times, hashes) in enumerate(held):
            search(made, doc, times, hashes, at)
        return made

    def flush() -> pa.RecordBatch:
        roots = [(a, forest.root(a)) for a in forest.parent]
        rows = [(a, b, None) for a, b in roots if a != b] + [(a, None, n) for a, n in links.items()]
        forest.parent.clear()
        links.clear()
        a, b, n = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(n, pa.int64())], ["a", "b", "links"])

    for batch in batches:
        shingles = batch.column("shingles")
        offsets, values = shingles.offsets.to_numpy(), shingles.values.to_numpy()
        keys = zip(*(batch.column(c).to_pylist() for c in ("block", "part", "guest", "doc_id", "copies")), strict=True)
        for row, (block, part, guest, doc, copies) in enumerate(keys):
            if (block, part) != group:
                if held:
                    settle()
                group, held, index = (block, part), [], None
            hashes = values[offsets[row] : offsets[row + 1]]
            if (block, part, guest, doc) == before and np.array_equal(hashes, before_hashes):
                continue  # a repeated row; copies counts it
            before, before_hashes = (block, part, guest, doc), hashes
            if not guest:
                held.append((doc, copies, hashes.copy()))
                continue
            if index is None:
                if not held:
                    continue  # no set was dealt to this index
                index, held = settle(), []
            search(index, doc, copies, hashes, None)
        yield flush()
    if held:
        settle()
    yield flush()
