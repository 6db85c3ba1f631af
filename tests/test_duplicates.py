"""The first of equal lines, as it was written."""

from __future__ import annotations

from tillroll.operators.cleaning import drop_exact_duplicates
from tillroll.schemas import RAW_LINES_SCHEMA


def test_first_lines_stay_as_written_and_lines_move_once(spark):
    def line(key, file, description, price, customer="7"):
        return (key, file, "500", "A", description, 2, "5/2/2024 10:00", price, customer, "France")

    first = [line(1, "b", "NA", -0.0, None), line(3, "a", "Mug", 1.5), line(4, "a", "mug", 1.5, ""), line(7, "b", None, None)]
    repeats = [line(2, "a", None, 0.0, "nan"), line(5, "b", "Mug", 1.5), line(6, "b", "mug", 1.5, "NULL"), line(8, "a", "", None)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = drop_exact_duplicates(spark.createDataFrame(repeats + first, RAW_LINES_SCHEMA).repartition(3))
        assert sorted(map(str, (tuple(r) for r in kept.collect()))) == sorted(map(str, first))
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
