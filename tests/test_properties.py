"""Laws that hold for any input: key numbering, funnel arithmetic, partitioning independence."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tillroll.operators import cleaning as C
from tillroll.operators import sequence
from tillroll.sources.tables import read_lines


def _ids(df, key, id_col):
    return {r[key]: r[id_col] for r in df.select(key, id_col).collect()}


def test_number_by_key_matches_brute_force(spark, monkeypatch):
    rnd = random.Random(7)
    keys = rnd.sample(range(-5_000_000, 5_000_000), 3000)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    expected = {k: 100 + i + 1 for i, k in enumerate(sorted(keys))}
    monkeypatch.setattr(sequence, "MIN_SLICE_WIDTH", 1000)
    monkeypatch.setattr(sequence, "MAX_SLICES", 64)
    for parts in (1, 3, 17):
        got = _ids(sequence.number_by_key(df.repartition(parts), "k", "id", start=100), "k", "id")
        assert got == expected


def test_number_by_order_matches_brute_force(spark):
    rnd = random.Random(11)
    # Made-up codes, with case and padding differences that must stay apart.
    codes = sorted({"".join(rnd.choice("ab Z9é") for _ in range(rnd.randint(1, 6))) for _ in range(2000)})
    rnd.shuffle(codes)
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    binary = sorted(codes, key=lambda s: s.encode("utf-8"))
    expected = {c: 7 + i + 1 for i, c in enumerate(binary)}
    for parts, slices in ((1, 1), (5, 4), (9, 13)):
        got = _ids(sequence.number_by_order(df.repartition(parts), ["code"], "id", start=7, slices=slices), "code", "id")
        assert got == expected


def test_funnel_law_and_partition_split(spark):
    raw = read_lines(spark, tables_dir("odd"))
    funnel = C.cleaning_funnel(raw).orderBy("stage").collect()
    clean_n = C.clean(raw).count()
    assert funnel[0].rows_after == raw.count()
    assert funnel[-1].rows_after == clean_n
    assert funnel[0].rows_after == funnel[-1].rows_after + sum(r.rows_removed for r in funnel)
    rejected = C.rejected_lines(raw)
    assert rejected.count() + clean_n == raw.count()
    both = rejected.join(C.clean(raw).select("line_id"), "line_id")
    assert both.count() == 0
    by_rule = {r.rule: r["count"] for r in rejected.groupBy("rule").count().collect()}
    for r in funnel[1:]:
        assert by_rule.get(r.rule, 0) == r.rows_removed


def test_clean_does_not_depend_on_partitioning(spark):
    raw = read_lines(spark, tables_dir("odd"))
    a = C.clean(raw).select("line_id", "total_amount").orderBy("line_id").collect()
    b = C.clean(raw.repartition(13, F.rand(3))).select("line_id", "total_amount").orderBy("line_id").collect()
    assert a == b
