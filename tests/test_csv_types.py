"""Column types inferred from export text."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tillroll.session import new_run_folder
from tillroll.sources.csv import as_number, read_inferred

NUMBERS = ["-2.5", "+.5", "7.", "1e5", "1E-3f", "85123D", "NaN", "+NaN", "inf", "-Infinity", "0x1.8p3", "0X.8P-1d", "9223372036854775808"]
WHOLE = ["1", " 8\t", "00012", "\x1f4\n", "-9223372036854775808", "+6 "]
TEXTS = ["", " ", "85123A", "C536379", "6/2/2024 7:53", "1 2", "1,5", "--1", "e5", ".", "Norway", "Infinityx", "0x10", "\u0661", "1e", "\u00a01", "nan f", "1_000", "-nan"]


def test_only_numbers_are_cast_and_just_as_by_a_cast(spark):
    df = spark.createDataFrame([(t,) for t in NUMBERS + WHOLE + TEXTS], "text string")
    for kind, others in (("double", TEXTS), ("bigint", NUMBERS + TEXTS)):
        rows = df.select("text", as_number(F.col("text"), kind).alias("number"), F.col("text").try_cast(kind).alias("cast")).collect()
        assert [repr(r.number) for r in rows] == [repr(r["cast"]) for r in rows]
        assert {r.text for r in rows if r.number is None} == set(others)


def test_inferred_types(spark):
    path = os.path.join(new_run_folder(spark, "csv-types"), "lines.csv")
    with open(path, "w") as f:
        f.write("whole,gaps,real,code,empty\n" + "1,2,1e3,85123A,\n" + "2,,-.5,7,\n")
    assert read_inferred(spark, path).dtypes == [("whole", "bigint"), ("gaps", "double"), ("real", "double"), ("code", "string"), ("empty", "double")]
