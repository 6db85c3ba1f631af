"""Intermediate tables of a job in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import new_run_folder

#: Parquet settings for rows of any size. A row may hold a whole block of texts, and writers and readers
#: hold a row group at once; by default its size is first looked at after a hundred rows.
ROW_GROUPS = {
    "parquet.block.size": str(16 << 20),
    "parquet.block.size.row.check.min": "1",
    "parquet.page.size.row.check.min": "1",
}


class Stage:
    """One run's folder for intermediate tables.

    A table is written once and read back by every later step, so a lost
    executor costs no more than the tasks that were running on it.
    """

    def __init__(self, spark, label: str):
        self._spark = spark
        self._root = new_run_folder(spark, label)
        self._count = 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        self._count += 1
        path = f"{self._root}/{self._count:03d}-{name}"
        df.write.options(**ROW_GROUPS).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def drop_documents(docs: DataFrame, rejected: DataFrame, stage: Stage) -> DataFrame:
    """docs, with all its columns, without the rows whose doc_id is in rejected.

    The ids are written first, so Spark knows their size when it plans the join
    and moves the texts only where the ids are too many to send to every task.
    Rows without doc_id cannot be rejected by it and stay.
    """
    ids = stage.keep(rejected.select(F.col("doc_id").alias("rejected_id")).distinct(), "rejected")
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.join(ids, F.col("doc.doc_id") == F.col("rejected_id"), "left_anti").select("doc.*")
