"""Lines are cleaned in small pieces of their files."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tillroll import session
from tillroll.plans import checks, cleaning, revisions
from tillroll.schemas import RAW_LINES_SCHEMA
from tillroll.session import checkpoint_lines
from tillroll.sources.tables import STORED_NAMES


def test_a_file_is_shared_by_tasks_while_lines_are_stored(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "LINES_SPLIT", 100_000)
    path = str(tmp_path / "lines")
    spark.range(200_000).coalesce(1).write.option("parquet.block.size", 50_000).parquet(path)
    lines = spark.read.parquet(path).withColumn("task", F.spark_partition_id())
    assert checkpoint_lines(lines).select("task").distinct().count() > 3
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None

    spark.conf.set("spark.sql.files.maxPartitionBytes", "64m")
    try:
        own = checkpoint_lines(spark.read.parquet(path).withColumn("task", F.spark_partition_id()))
        assert own.select("task").distinct().count() == 1
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "64m"
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_figures_about_lines_are_stored_while_splits_are_small(spark, tmp_path):
    line = (1, "exports/invoices_2024_05.csv", "500", "A", "MUG", 2, "5/2/2024 10:00", 1.5, "7", "France")
    spark.createDataFrame([line], RAW_LINES_SCHEMA).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    products = spark.createDataFrame([(3, "A", "MUG", Decimal("1.20"))], "product_id long, stock_code string, description string, unit_price decimal(10,2)")
    for name in [*STORED_NAMES.values(), "categories", "product_categories"]:
        products.write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (checks.run_profile_duplicates, cleaning.run_cleaning_funnel, revisions.run_price_changes):
        figures = job(spark, str(tmp_path))
        assert figures.count() > 0 and figures.inputFiles() == []


def test_lines_are_stored_in_small_pieces(spark, tmp_path, monkeypatch):
    line = ("exports/invoices_2024_05.csv", "500", "A", "MUG", 2, "5/2/2024 10:00", 1.5, "7", "France")
    lines = spark.range(40_000).selectExpr("id", *[f"'{v}'" if isinstance(v, str) else f"{v}" for v in line]).toDF(*RAW_LINES_SCHEMA.names)
    typed = lines.select(*[F.col(f.name).cast(f.dataType) for f in RAW_LINES_SCHEMA])
    typed.coalesce(1).write.option("parquet.block.size", 20_000).parquet(str(tmp_path / "invoice_lines.parquet"))
    seen = []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, **o: (seen.append(spark.conf.get("spark.sql.files.maxPartitionBytes", None)), write(self, path, **o))[1])
    for job, left in ((cleaning.run_dedup_exact, 1), (cleaning.run_clean_transactions, 1), (cleaning.run_rejected_lines, 39_999)):
        assert job(spark, str(tmp_path)).count() == left
    assert seen == [str(session.LINES_SPLIT)] * 3
