"""Secrets in texts, judged by who holds them, with DataFrame functions only.

Patterns find candidates. Aggregating their hashes by distinct repositories and
owners over the whole corpus tells values that are copied widely, as examples
from documentation are, from values of a single owner, which look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import Stage

#: Kinds of secret in the order of their listing: pattern, group of the value, least length of the value.
KINDS = {
    "assign": (r"((?i)password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "key": (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}={0,2}", 0, 24),
}
#: Kinds that every match counts for; the others count only where a single owner has the value.
BASE_KINDS = ["assign", "access", "hex"]
#: Owners from which on a value counts as a copied example.
COPIED_BY = 3


def _matches(text: Column, kind: str) -> Column:
    """All matches of a kind as an array of (start, kind number, end, value), positions in characters."""
    pattern, group, least = KINDS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    between = F.split(text, pattern, -1)
    order = list(KINDS).index(kind)

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["between"])
        end = start + F.char_length(piece["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pieces = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"), found.alias("match"), values.alias("value"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>").alias("spans"))
    spans = F.aggregate(pieces, nothing, step, lambda state: state["spans"])
    return F.filter(spans, lambda s: F.char_length(s["value"]) >= least)


def _may_hold_secret(text: Column) -> Column:
    """One look at each text; only the few that pass are taken apart."""
    assigned = text.rlike(r"[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{8}") & text.rlike(KINDS["assign"][0])
    return assigned | text.contains("AKIA") | text.rlike(KINDS["hex"][0]) | text.rlike(KINDS["key"][0])


def _candidates(docs: DataFrame, owner: str, repository: str, stage: Stage) -> DataFrame:
    """Candidate spans of all texts that hold any."""
    likely = docs.where(_may_hold_secret(F.col("text")))
    rows = stage.keep(likely.select("doc_id", F.col(owner).alias("owner"), F.col(repository).alias("repository"), "text"), "likely")
    spans = rows.select("doc_id", "owner", "repository", *[_matches(F.col("text"), k).alias(k) for k in KINDS])
    mixed = F.filter("key", lambda s: s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]") & s["value"].rlike("[0-9].*[0-9]"))
    base = F.concat(*BASE_KINDS)
    apart = F.filter(mixed, lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return spans.select("doc_id", "owner", "repository", F.array_sort(F.concat(base, apart)).alias("spans"))


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "source") -> DataFrame:
    """One row per document and secret found.

    docs needs doc_id (long), text and the columns that name a text's owner and
    repository. Returns doc_id, kind, start and end (characters, end exclusive),
    value, repositories and owners (distinct ones that hold the value) and
    verdict: `live` for a value of one owner, `copied` for one of COPIED_BY
    owners or more, else `shared`. Long keys of no known form are reported only
    if live. Texts without a secret, null ones included, have no row; a null
    owner counts as an owner of its own.
    """
    stage = Stage(docs.sparkSession, "secret-scan")
    held = _candidates(docs, owner, repository, stage)
    found = stage.keep(held.select("doc_id", "owner", "repository", F.explode("spans").alias("span")).select("doc_id", "owner", "repository", "span.*"), "candidates")
    hashed = found.withColumn("value_hash", F.sha2("value", 256))
    # One row per value and holder first, so a value copied everywhere stays small.
    holders = hashed.groupBy("value_hash", F.coalesce("owner", F.lit("")).alias("owner"), F.coalesce("repository", F.lit("")).alias("repository")).agg(F.lit(1).alias("one"))
    known = stage.keep(holders.groupBy("value_hash").agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")), "holders")
    verdict = F.when(F.col("owners") == 1, "live").when(F.col("owners") >= COPIED_BY, "copied").otherwise("shared")
    kind = F.element_at(F.array(*[F.lit(k) for k in KINDS]), F.col("kind") + 1)
    judged = hashed.join(known, "value_hash").withColumn("verdict", verdict).withColumn("kind", kind)
    return judged.where(F.col("kind").isin(BASE_KINDS) | (F.col("verdict") == "live")).select(
        "doc_id", "kind", "start", "end", "value", "repositories", "owners", "verdict"
    )


def secrets_per_document(docs: DataFrame, owner: str = "source", repository: str = "source") -> DataFrame:
    """Every document with the numbers and places of its secrets, by kind and by verdict.

    Repeated rows have the same secrets each. A row without doc_id has none
    here, since they could not be told from those of other such rows;
    scan_secrets lists them.
    """
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    place = F.struct("start", order.alias("order"), "end", "kind", "verdict")
    secrets = scan_secrets(docs, owner, repository)
    own = secrets.groupBy("doc_id").agg(F.array_sort(F.collect_set(place)).alias("places"))

    def listed(places: Column) -> Column:
        return F.array_join(F.transform(places, lambda p: F.concat_ws(":", p["kind"], p["start"], p["end"])), ",")

    def number(field: str, value: str) -> Column:
        return F.size(F.filter(places, lambda p: p[field] == value)).cast("long").alias(f"n_{value}")

    places = F.coalesce("places", F.array().cast("array<struct<start:int,order:bigint,end:int,kind:string,verdict:string>>"))
    base = F.filter(places, lambda p: p["kind"].isin(BASE_KINDS))
    return (
        docs.select("doc_id")
        .join(own, "doc_id", "left")
        .select(
            "doc_id",
            *[number("kind", k) for k in BASE_KINDS],
            F.sha2(listed(base), 256).alias("base_sha256"),
            listed(places).alias("spans"),
            number("verdict", "live"),
            number("verdict", "copied"),
        )
    )
