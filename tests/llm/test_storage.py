"""Intermediate tables whose rows hold megabytes each."""

from __future__ import annotations

from glob import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tillroll.llm.storage import Stage


def test_a_row_group_holds_few_large_rows(spark):
    rows = spark.range(12, numPartitions=1).withColumn("values", F.transform(F.sequence(F.lit(1), F.lit(1_000_000)), lambda i: F.xxhash64("id", i)))
    kept = Stage(spark, "large-rows").keep(rows, "rows")
    (path,) = {f.removeprefix("file://") for f in kept.inputFiles()}
    metadata = pq.ParquetFile(glob(path)[0]).metadata
    assert max(metadata.row_group(i).num_rows for i in range(metadata.num_row_groups)) <= 4
    assert kept.select(F.sum(F.size("values"))).first()[0] == 12_000_000
