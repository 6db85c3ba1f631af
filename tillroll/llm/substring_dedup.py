"""Substring deduplication: remove every run of 20 words that also starts earlier in the corpus.

Windows are dealt to shards by their minimizer, the least hash of the five-word
runs inside, so equal windows meet in one shard, and neighbouring windows mostly
travel together as one stretch of words. Stretches whose minimizer occurs once
go no further. Each shard builds a compressed FM-index over its stretches and
streams them against it by backward search.

A phrase that very many documents hold in different surroundings would bring all
of them into one shard. Windows with such a minimizer are dealt one by one, by a
hash of all their words, so only equal ones meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.fm_index import FMIndex
from tillroll.llm.storage import Stage
from tillroll.llm.words import blocks_of, find_words, mix, window_hashes

WINDOW_WORDS = 20
MINIMIZER_WORDS = 5
#: Words in the stretches of one shard. Minimizers whose stretches hold more are common.
SHARD_WORDS = 1_000_000


def _stretches(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimizer: (text, start, windows, minimizer), start counted in the block's words."""
    span = WINDOW_WORDS - MINIMIZER_WORDS + 1
    gram = window_hashes(hashes, MINIMIZER_WORDS)
    least, width = gram, 1
    while width < span:  # the minimum over span grams from minima over shorter runs
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    count = np.maximum(np.diff(first) - WINDOW_WORDS + 1, 0)
    ends = np.cumsum(count)
    total = int(ends[-1]) if len(ends) else 0
    start = np.arange(total) + np.repeat(first[:-1] - (ends - count), count)
    text, key = np.repeat(np.arange(len(count)), count), least[start]
    new = np.ones(total, bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return text[at], start[at], np.diff(np.append(at, total)), key[at].view(np.int64)


def _repeat_inside(hashes: np.ndarray, start: np.ndarray, windows: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Stretches that hold their minimizer twice or more; only those can repeat a window of their own."""
    if not len(start):
        return np.zeros(0, bool)
    length = windows + WINDOW_WORDS - MINIMIZER_WORDS
    ends = np.cumsum(length)
    gram = window_hashes(hashes, MINIMIZER_WORDS)[np.arange(ends[-1]) + np.repeat(start - (ends - length), length)]
    return np.add.reduceat(gram == np.repeat(key.view(np.uint64), length), ends - length, dtype=np.int64) > 1


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks_of(batch, "text"):
            words = find_words(block.column("text"))
            text, start, windows, key = _stretches(words.hashes, words.first)
            ids = block.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(key),
                    pa.array(ids[text]),
                    pa.array((start - words.first[text]).astype(np.int32)),
                    pa.array(windows.astype(np.int32)),
                    pa.array(_repeat_inside(words.hashes, start, windows, key)),
                ],
                ["key", "doc_id", "start", "windows", "repeats"],
            )


def _met_again(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Of stretches dealt by key, those that can hold a repeated window, and whether all with their key hold more than most words."""
    schema = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("repeats", pa.bool_())])
    table = pa.Table.from_batches(list(batches), schema)
    _, which, times = np.unique(table.column("key").to_numpy(), return_inverse=True, return_counts=True)
    if len(which):
        common = np.bincount(which, table.column("windows").to_numpy() + WINDOW_WORDS - 1.0) > most
        told = table.drop_columns(["key", "repeats"]).append_column("common", pa.array(common[which]))
        yield from told.filter(pa.array((times[which] > 1) | table.column("repeats").to_numpy())).combine_chunks().to_batches()


def _repeats(codes: np.ndarray, length: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches whose words equal those of an earlier one, and which of these stand at another place than the earliest.

    A repeated row holds every stretch a second time at the same place; that is
    no reason to remove it.
    """
    ends = np.cumsum(length)
    place = (np.arange(ends[-1]) - np.repeat(ends - length, length)).astype(np.uint64)
    whole = np.add.reduceat(mix(codes + mix(place)), ends - length) + length.astype(np.uint64)
    return _later(whole, doc, start)


def _later(whole: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have the hash of an earlier one, and which of these stand at another place than the earliest."""
    sort = np.lexsort((start, doc, whole))
    again, elsewhere = np.zeros(len(whole), bool), np.zeros(len(whole), bool)
    again[sort[1:]] = whole[sort][1:] == whole[sort][:-1]
    earliest = sort[np.maximum.accumulate(np.where(again[sort], 0, np.arange(len(sort))))]
    elsewhere[sort] = (doc[sort] != doc[earliest]) | (start[sort] != start[earliest])
    return again, elsewhere


def _single_windows(hashes: np.ndarray, start: np.ndarray, windows: np.ndarray, doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """The windows of stretches with a common minimizer, as rows of _cut_out: null for words and a hash of the window as key.

    Of equal windows in a block only the earliest is dealt; those at other
    places repeat it and are settled. So a window found everywhere costs its
    shard a row per block, not per document.
    """
    ends = np.cumsum(windows)
    step = np.arange(ends[-1]) - np.repeat(ends - windows, windows)
    key = window_hashes(hashes, WINDOW_WORDS)[np.repeat(start, windows) + step].view(np.int64)
    doc, place = np.repeat(doc, windows), np.repeat(place, windows) + step
    again, elsewhere = _later(key, doc, place)
    told = ~again | elsewhere
    n = int(told.sum())
    # Settled rows have an empty list, the others null.
    words = pa.ListArray.from_arrays(pa.array(np.zeros(n + 1, np.int32)), pa.array([], pa.int32()), mask=pa.array(~again[told]))
    return pa.RecordBatch.from_arrays([pa.array(key[told]), pa.array(doc[told]), pa.array(place[told].astype(np.int32)), pa.array(np.ones(n, np.int32)), words], ["key", "doc_id", "start", "windows", "words"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each document's listed stretches, and the single windows of those with a common minimizer.

    Of equal stretches in a block only the earliest goes to the index. The
    others repeat it, so their windows are settled: they go without words.
    """
    for batch in batches:
        for block in blocks_of(batch, "text"):
            words = find_words(block.column("text"))
            ids = block.column("doc_id").to_numpy(zero_copy_only=False)
            listed = block.column("starts")
            text, start, windows, key = _stretches(words.hashes, words.first)
            own = np.repeat(np.arange(len(ids)), np.diff(listed.offsets.to_numpy()))
            wanted = np.sort(listed.flatten().to_numpy() + words.first[own])
            chosen = np.isin(start, wanted, assume_unique=True)
            text, start, windows, key = text[chosen], start[chosen], windows[chosen], key[chosen]
            listed = block.column("common")
            own = np.repeat(np.arange(len(ids)), np.diff(listed.offsets.to_numpy()))
            common = np.isin(start, listed.flatten().to_numpy() + words.first[own])
            if common.any():
                yield _single_windows(words.hashes, start[common], windows[common], ids[text[common]], (start - words.first[text])[common])
                text, start, windows, key = text[~common], start[~common], windows[~common], key[~common]
            if not len(text):
                continue
            length = windows + WINDOW_WORDS - 1
            ends = np.cumsum(length)
            place = np.arange(ends[-1]) - np.repeat(ends - length, length)
            codes = words.hashes[np.repeat(start, length) + place]
            again, elsewhere = _repeats(codes, length, ids[text], start - words.first[text])
            codes = codes.astype(np.uint32).view(np.int32)[np.repeat(~again, length)]
            told = ~again | elsewhere
            text, start, windows, key = text[told], start[told], windows[told], key[told]
            offsets = np.concatenate([[0], np.cumsum(np.where(again, 0, length)[told])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(ids[text]), pa.array((start - words.first[text]).astype(np.int32)), pa.array(windows.astype(np.int32)), pa.ListArray.from_arrays(offsets, pa.array(codes))],
                ["key", "doc_id", "start", "windows", "words"],
            )


def _search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of words (doc_id, begin, end) in windows that start earlier elsewhere."""
    kept, single = [], []
    for batch in batches:
        alone = batch.column("words").is_null()
        single.append(batch.select(["key", "doc_id", "start"]).filter(alone))
        batch = batch.filter(pc.invert(alone))
        begin = batch.column("start").to_numpy()
        settled = pc.list_value_length(batch.column("words")).to_numpy() == 0
        yield _runs(batch.column("doc_id").to_numpy()[settled], begin[settled], (begin + batch.column("windows").to_numpy() + WINDOW_WORDS - 1)[settled])
        kept.append(batch.filter(pa.array(~settled)))
    if any(len(s) for s in single):
        key, doc, begin = (c.to_numpy() for c in pa.Table.from_batches(single).columns)
        _, elsewhere = _later(key, doc, begin)
        yield _runs(doc[elsewhere], begin[elsewhere], begin[elsewhere] + WINDOW_WORDS)
    table = pa.Table.from_batches(kept).sort_by([("doc_id", "ascending"), ("start", "ascending")]).combine_chunks() if kept else None
    if not table:
        return
    doc, begin, windows = (table.column(c).to_numpy() for c in ("doc_id", "start", "windows"))
    words = table.column("words").combine_chunks().flatten().to_numpy()
    length = windows + WINDOW_WORDS - 1
    again, elsewhere = _repeats(words.view(np.uint32).astype(np.uint64), length, doc, begin)
    yield _runs(doc[elsewhere], begin[elsewhere], (begin + length)[elsewhere])
    _, codes = np.unique(words[np.repeat(~again, length)], return_inverse=True)
    doc, begin, windows, length = doc[~again], begin[~again], windows[~again], length[~again]
    ends = np.cumsum(length)
    # Code 0 stands between the stretches, so no match crosses them; their order is that of the corpus.
    text = np.insert(codes + 1, ends, 0)
    at = ends - length + np.arange(len(ends))
    many = np.cumsum(windows)
    starts = np.arange(many[-1]) + np.repeat(at - (many - windows), windows)
    found, earliest = FMIndex(text, WINDOW_WORDS).earliest_repeated(text, starts, WINDOW_WORDS)
    later = np.sort(found[earliest < found])
    if len(later):
        stretch = np.searchsorted(at, later, side="right") - 1
        place = begin[stretch] + later - at[stretch]
        new = np.concatenate([[True], (stretch[1:] != stretch[:-1]) | (place[1:] > place[:-1] + WINDOW_WORDS)])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(later)) - 1
        yield _runs(doc[stretch[first]], place[first], place[last] + WINDOW_WORDS)


def _runs(doc: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32))], ["doc_id", "begin", "end"])


def _rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks_of(batch, "text"):
            words = find_words(block.column("text"))
            change = np.zeros(len(words.start) + 1, np.int64)
            for name, sign in (("begins", 1), ("ends", -1)):
                listed = block.column(name)
                own = np.repeat(np.arange(len(listed)), np.diff(listed.offsets.to_numpy()))
                np.add.at(change, np.minimum(words.first[own] + listed.flatten().to_numpy(), words.first[own + 1]), sign)
            kept = np.cumsum(change)[:-1] == 0
            texts, removed = [], []
            for a, b in zip(words.first[:-1], words.first[1:], strict=True):
                own = np.flatnonzero(kept[a:b]) + a
                removed.append(b - a - len(own))
                texts.append(b" ".join(words.data[s:e].tobytes() for s, e in zip(words.start[own], words.end[own], strict=True)))
            digest = [hashlib.sha256(t).hexdigest() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.diff(words.first)), pa.array(removed, pa.int64()), pa.array(digest, pa.string()), pa.array([t.decode() for t in texts], pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "text"],
            )


def _deal_to_shards(docs: DataFrame, stage: Stage, most: int) -> DataFrame:
    """Stretches and single windows that can repeat, dealt so that equal windows meet and a shard holds about most words."""
    outline = docs.mapInArrow(_outline, "key long, doc_id long, start int, windows int, repeats boolean").repartition("key")
    again = stage.keep(outline.mapInArrow(partial(_met_again, most=most), "doc_id long, start int, windows int, common boolean"), "again")
    size = again.agg(F.coalesce(F.sum(F.col("windows").cast("long") + WINDOW_WORDS - 1), F.lit(0))).first()[0]
    listed = again.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list(F.when(F.col("common"), F.col("start"))).alias("common"))
    cut = docs.join(listed, "doc_id").mapInArrow(_cut_out, "key long, doc_id long, start int, windows int, words array<int>")
    return cut.repartition(size // most + 1, "key")


def dedup_substrings(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Texts without the words of 20-word windows that also start earlier.

    docs needs doc_id (long) and text. Earlier means in a document of
    smaller doc_id, or before in the same one; windows are judged on the input.
    Returns doc_id, n_words, n_removed, kept_sha256 and text, the words left
    joined by one space. A null text has no words. Rows that repeat a whole
    document are treated alike, not as copies of each other. Rows without doc_id
    keep all their words and count for no other document.
    """
    stage = Stage(docs.sparkSession, "substring-dedup")
    docs = docs.select("doc_id", "text")
    shards = _deal_to_shards(docs.where("doc_id is not null"), stage, shard_words)
    removed = stage.keep(shards.mapInArrow(_search_shard, "doc_id long, begin int, end int"), "removed")
    runs = removed.groupBy("doc_id").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    none = F.array().cast("array<int>")
    joined = docs.join(runs, "doc_id", "left").select("doc_id", "text", F.coalesce("begins", none).alias("begins"), F.coalesce("ends", none).alias("ends"))
    return joined.mapInArrow(_rebuild, "doc_id long, n_words long, n_removed long, kept_sha256 string, text string")
