"""Best-fit packing of documents into training sequences by linear grouping.

Only the number of pieces of each length decides a packing, so it is planned on
that histogram, which has as many entries as a sequence has tokens, whatever
the size of the corpus:

1. Large lengths are split into groups of equally many pieces and rounded up to
   the largest of their group.
2. Sequences are filled with the configuration of these few sizes that leaves
   the least room, as often as the pieces last.
3. Actual lengths take the places of the rounded ones.
4. Small pieces go, largest first, where they leave the least room.

Each piece then finds its place by its rank among pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.memory import then_release
from tillroll.llm.storage import Stage
from tillroll.llm.tokens import word_tokenizer
from tillroll.llm.words import blocks_of

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
#: Groups of equally many large pieces.
GROUPS = 600
#: Pieces up to this share of a sequence are small.
SMALL = 0.4

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, most: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Token pieces of each document: its ids and a closing id 0, cut only where longer than a sequence.

    A null text is one closing id. part and nth number the pieces of one length
    within a task. with_ids adds the ids themselves.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for block in blocks_of(batch, "text", 4 << 20):
                ids, bounds = word_tokenizer(tokenizer_path).encode(block.column("text"))
                rows, own = [], []
                for doc, begin, end in zip(block.column("doc_id").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                    whole = np.append(ids[begin:end], np.uint32(END_OF_TEXT)).astype("<u4")
                    for k, start in enumerate(range(0, len(whole), most)):
                        piece = whole[start : start + most]
                        rows.append((doc, k, start, len(piece), zlib.crc32(piece.tobytes()), part, seen[len(piece)]))
                        seen[len(piece)] += 1
                        own.append(piece)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
                if with_ids:
                    columns.append(pa.array([x.astype(np.int32) for x in own], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(then_release(cut), PIECES + (", ids array<int>" if with_ids else ""))


class _Lengths:
    """Lengths of a group still to be placed, longest first."""

    def __init__(self, counts: list[tuple[int, int]]):
        self.left = [list(c) for c in counts][::-1]

    def take(self, n: int) -> list[int]:
        out = []
        while n:
            last = self.left[-1]
            k = min(n, last[1])
            out += [last[0]] * k
            n, last[1] = n - k, last[1] - k
            if not last[1]:
                self.left.pop()
        return out


def plan_sequences(counts: np.ndarray, most: int = SEQUENCE_TOKENS, groups: int = GROUPS) -> list[tuple[int, list[int]]]:
    """Packings as (sequences, lengths in each), from the number of pieces of each length 0 to most."""
    small = int(most * SMALL)
    sizes, lengths = _rounded(counts, small, groups)
    packed: dict[int, list[tuple[int, list[int]]]] = {}

    def put(times: int, content: list[int]) -> None:
        packed.setdefault(most - sum(content), []).append((times, content))

    left = {size: sum(n for _, n in own) for size, own in sizes.items()}
    while left:
        config = Counter(_fullest(left, most))
        times = min(left[s] // n for s, n in config.items())
        for size, n in config.items():
            left[size] -= n * times
            if not left[size]:
                del left[size]
        while times:
            same = min(times, *(lengths[s].left[-1][1] // n for s, n in config.items()))
            if same:
                taken = {s: lengths[s].left[-1][0] for s in config}
                put(same, [taken[s] for s, n in config.items() for _ in range(n)])
                for s, n in config.items():
                    lengths[s].left[-1][1] -= n * same
                    if not lengths[s].left[-1][1]:
                        lengths[s].left.pop()
            else:
                same = 1
                put(1, [x for s, n in config.items() for x in lengths[s].take(n)])
            times -= same
    for size in range(small, 0, -1):
        _place(int(counts[size]), size, packed, most)
    return [batch for batches in packed.values() for batch in batches]


def _rounded(counts: np.ndarray, small: int, groups: int) -> tuple[dict[int, list[tuple[int, int]]], dict[int, _Lengths]]:
    """Large lengths by the size they are rounded up to."""
    each = max(1, -(-int(counts[small + 1 :].sum()) // groups))
    sizes: dict[int, list[tuple[int, int]]] = {}
    group, room = 0, 0
    for length in range(len(counts) - 1, small, -1):
        n = int(counts[length])
        while n:
            if not room:
                group, room = length, each
            k = min(n, room)
            sizes.setdefault(group, []).append((length, k))
            n, room = n - k, room - k
            if group == length and not room:
                room = n  # all pieces of one length are in one group
    return sizes, {size: _Lengths(own) for size, own in sizes.items()}


def _fullest(left: dict[int, int], most: int) -> list[int]:
    """The configuration with the largest size left that fills a sequence best, larger sizes first."""
    first = max(left)
    room = most - first
    came: list[int] = [-1] * (room + 1)  # the size that reached each sum last
    came[0] = 0
    for size in sorted(left, reverse=True):
        if size > room:
            continue
        spare = left[size] - (size == first)
        used = [0] * (room + 1)
        for total in range(size, room + 1):
            if came[total] < 0 <= came[total - size] and used[total - size] < spare:
                came[total], used[total] = size, used[total - size] + 1
    total = max(t for t in range(room + 1) if came[t] >= 0)
    out = [first]
    while total:
        out.append(came[total])
        total -= came[total]
    return out


def _place(n: int, size: int, packed: dict[int, list[tuple[int, list[int]]]], most: int) -> None:
    """Put n small pieces of one size where they leave the least room, else into new sequences."""
    while n:
        room = min((r for r, own in packed.items() if r >= size and own), default=None)
        times, content = packed[room].pop() if room is not None else (n, [])
        room = most if room is None else room
        each = room // size
        full = min(times, n // each)
        if full:
            packed.setdefault(room - each * size, []).append((full, content + [size] * each))
            n -= full * each
        else:
            packed.setdefault(room - n * size, []).append((1, content + [size] * n))
            full, n = 1, 0
        if times > full and content:
            packed.setdefault(room, []).append((times - full, content))


def _places(plan: list[tuple[int, list[int]]]) -> np.ndarray:
    """Rows (length, first rank, pieces per sequence, first sequence, offset), by length and rank."""
    rows, rank, sequence = [], Counter(), 0
    for times, content in plan:
        offset = 0
        for length, n in sorted(Counter(content).items(), reverse=True):
            rows.append((length, rank[length], n, sequence, offset))
            rank[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece a sequence_id and its offset there.

    pieces needs length (1 to most), part and nth as cut_into_pieces makes them;
    its other columns stay. Read it from a written table: ranks rest on its rows
    being the same each time.
    """
    tally = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    earlier = tally.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    counts = np.zeros(most + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places = _places(plan_sequences(counts, most))
    key = places[:, 0] << 44 | places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("nth").to_numpy() + batch.column("before").to_numpy()
            own = places[np.searchsorted(key, length << 44 | rank, side="right") - 1]
            turn, at = np.divmod(rank - own[:, 1], own[:, 2])
            kept = batch.drop_columns(["part", "nth", "before"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(own[:, 3] + turn), pa.array(own[:, 4] + at * length)], [*kept.schema.names, "sequence_id", "offset"])

    joined = pieces.join(earlier, ["length", "part"]).select(*pieces.columns, "before")
    kept = joined.drop("part", "nth", "before").schema.add("sequence_id", "long").add("offset", "long")
    return joined.mapInArrow(place, kept)


def pack_documents(docs: DataFrame, tokenizer_path: str, most: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most `most` tokens.

    docs needs doc_id (long) and text; other columns are ignored. Returns per
    piece doc_id, piece, start, length, ids_crc32, sequence_id and offset, and
    ids on request. Sequences have no gaps. An empty table packs into none. Rows
    without doc_id and repeated rows are packed each.
    """
    stage = Stage(docs.sparkSession, "packing")
    return pack_pieces(stage.keep(cut_into_pieces(docs, tokenizer_path, most, with_ids), "pieces"), most)
