"""Personal data in texts, found by form and by the company it keeps.

Addresses and numbers of a known form are seeds. The words around them become
lexical patterns. A graph links each pattern to the identifiers that occur in
it, over the whole corpus, and is scored in turns: patterns filled mostly by
known identifiers of one kind are trusted, and what else fills trusted patterns
becomes known. So numbers written in no known form are found where people write
such numbers.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import Stage
from tillroll.llm.words import blocks_of

#: Kinds of personal data in the order of their listing.
KINDS = ["email", "ip", "card", "phone"]
#: Known identifiers of one kind that a pattern must hold, and their least share among all that it holds.
LEAST_SEEDS = 5
LEAST_SHARE = 0.75
#: Turns of scoring at most; each reaches identifiers one more pattern away from the seeds.
TURNS = 4
#: Tasks that share the rows of one value or pattern, which very many texts may hold.
SALTS = 16
#: Characters before and after an identifier that are searched for its neighbouring words.
REACH = 60

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always begins with its run of digits, so later digits of a run need no try.
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Numbers of six digits or more, also with short capitals before them: they may be identifiers.
_NUMBER = re.compile(r"(?<![^\s\"'(\[:=,;<>#])\(?[A-Z]{0,4}[0-9](?:[ ()./-]{0,2}[0-9])+")
_NOT_DIGIT = re.compile(r"[^0-9]")

FOUND = (
    "row long, doc_id long, base array<struct<kind:int,start:int,end:int>>, "
    "seen array<struct<kind:int,start:int,end:int,value:string,patterns:array<string>>>"
)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _at_most_255(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of addresses and numbers of a known form, by kind and place."""
    spans = [(0, *span) for span in _emails(text)]
    spans += [(1, m.start(), m.end()) for m in _IP.finditer(text) if all(_at_most_255(part) for part in m.groups())]
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append((2, match.start(), match.end()))
    for match in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            spans.append((3, match.start(), match.end()))
    return spans


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The two words before a span, and the words on both sides of it."""
    before = text[max(0, start - REACH) : start].lower().split()
    after = text[end : end + REACH].lower().split()
    left = [" ".join(before[-2:]) + " _"] if len(before) > 1 else []
    return left + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


def _seen(text: str, base: list[tuple[int, int, int]]) -> list[dict]:
    """Identifiers of known form, and numbers outside them that may be identifiers, with their patterns."""
    spans = [*base]
    starts = sorted(start for _, start, _ in base)
    reached = list(accumulate((end for _, _, end in sorted(base, key=itemgetter(1))), max))
    for match in _NUMBER.finditer(text):
        before = bisect_left(starts, match.end())
        known = before and reached[before - 1] > match.start()
        if not known and len(_NOT_DIGIT.sub("", match[0])) >= 6:
            spans.append((None, *match.span()))
    return [
        {"kind": kind, "start": start, "end": end, "value": re.sub(r"[\s()./-]", "", text[start:end]).lower(), "patterns": _patterns(text, start, end)}
        for kind, start, end in spans
    ]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 33
    kind = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    seen_kind = pa.struct([*kind, ("value", pa.string()), ("patterns", pa.list_(pa.string()))])
    for batch in batches:
        for block in blocks_of(batch, "text"):
            likely = pc.match_substring_regex(block.column("text"), "[0-9@]").fill_null(False).to_pylist()
            base, seen = [], []
            for k, found in enumerate(likely):
                text = block.column("text")[k].as_py() if found else ""
                spans = known_forms(text)
                base.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans])
                seen.append(_seen(text, spans) if found else [])
            rows = pa.array(range(row, row + block.num_rows), pa.int64())
            row += block.num_rows
            columns = [rows, block.column("doc_id"), pa.array(base, pa.list_(kind)), pa.array(seen, pa.list_(seen_kind))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "base", "seen"])


def _for_all_salts(df: DataFrame) -> DataFrame:
    return df.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))


def _trusted_patterns(edges: DataFrame, known: DataFrame) -> DataFrame:
    """Patterns filled mostly by known identifiers of one kind: pattern, kind and the share of these."""
    counts = [F.count_if(F.col("kind") == k) for k in range(len(KINDS))]
    filled = edges.join(_for_all_salts(known), ["value", "salt"], "left").groupBy("pattern").agg(F.count("*").alias("n"), F.array(*counts).alias("held"))
    most = F.array_max("held")
    trusted = filled.where((most >= LEAST_SEEDS) & (most >= LEAST_SHARE * F.col("n")))
    return trusted.select("pattern", (F.array_position("held", most) - 1).cast("int").alias("pattern_kind"), (most / F.col("n")).alias("share"))


def spread_from_seeds(edges: DataFrame, seeds: DataFrame, stage: Stage, turns: int = TURNS) -> DataFrame:
    """Identifiers known after a few turns over the graph of patterns and values: value and kind.

    edges has the distinct pairs of pattern and value, each with a salt; seeds has
    the values known by their form. Each turn is written before the next reads it.
    """
    known, n = seeds, seeds.count()
    for turn in range(turns if n else 0):
        patterns = _trusted_patterns(edges, known)
        filling = edges.join(_for_all_salts(patterns), ["pattern", "salt"]).groupBy("value").agg(F.max_by("pattern_kind", F.struct("share", -F.col("pattern_kind"))).alias("kind"))
        more = stage.keep(known.unionByName(filling.join(known, "value", "left_anti")), f"known-{turn}")
        before, n = n, more.count()
        known = more
        if n == before:
            break
    return known


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every row of docs with its personal data.

    docs needs doc_id (long) and text. Returns doc_id, base (spans of known form
    as kind, start and end, in characters, end exclusive; kind counts KINDS from
    0) and added (spans that only their surroundings give away; their kind is
    that of the pattern). Null and empty texts have none. Repeated rows and rows
    without doc_id have a result each. An empty table gives an empty result.
    Very long texts are searched whole, in time that grows with their length.
    """
    stage = Stage(docs.sparkSession, "personal-data")
    found = stage.keep(docs.select("doc_id", "text").mapInArrow(_scan, FOUND), "found")
    seen = found.select("row", F.explode("seen").alias("span")).select("row", "span.*")
    # A value counts once per pattern, however many texts repeat both.
    pairs = seen.select("value", F.explode("patterns").alias("pattern")).distinct()
    edges = stage.keep(pairs.withColumn("salt", F.pmod(F.hash("pattern", "value"), F.lit(SALTS))), "edges")
    seeds = stage.keep(seen.where("kind IS NOT NULL").groupBy("value").agg(F.min("kind").alias("kind")), "seeds")
    known = spread_from_seeds(edges, seeds, stage).join(seeds.select("value"), "value", "left_anti")
    parts = _for_all_salts(known.withColumnRenamed("kind", "known_kind"))
    unknown = seen.where("kind IS NULL").withColumn("salt", F.pmod("row", F.lit(SALTS)).cast("int"))
    place = F.struct(F.col("known_kind").alias("kind"), "start", "end")
    added = unknown.join(parts, ["value", "salt"]).groupBy("row").agg(F.array_sort(F.collect_list(place)).alias("added"))
    nothing = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    return found.select("row", "doc_id", "base").join(added, "row", "left").select("doc_id", "base", F.coalesce("added", nothing).alias("added"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined in order of kind and start."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def personal_data_per_document(docs: DataFrame) -> DataFrame:
    """Numbers of known forms by kind, a digest of their places, and all spans, per row of docs."""

    def number(order: int, kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == order)).cast("long").alias(f"n_{kind}")

    return find_personal_data(docs).select(
        "doc_id",
        *[number(k, kind) for k, kind in enumerate(KINDS)],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "added")).alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )
