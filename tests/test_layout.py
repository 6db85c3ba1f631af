"""The clustered fact table: same rows, and filters on a product or a day leave most files unread."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tillroll.plans.warehouse import write_clustered
from tillroll.session import new_run_folder
from tillroll.sources.tables import read_star


def rows_scanned(df) -> int:
    """Rows that the file scan hands on after skipping row groups."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    while plan.children().size():
        plan = plan.children().head()
    return plan.metrics().apply("numOutputRows").value()


def test_filters_skip_files(spark):
    facts = read_star(spark, tables_dir("sf0.01")).facts
    stored = write_clustered(facts, f"{new_run_folder(spark, 'layout')}/facts", slices=16)
    total = facts.count()
    assert stored.drop("invoice_year").exceptAll(facts).count() == facts.exceptAll(stored.drop("invoice_year")).count() == 0

    files = stored.select("product_id", F.to_date("invoice_date").alias("day"), F.input_file_name().alias("file"))
    every = files.select("file").distinct().count()
    products = files.groupBy("product_id").count().orderBy("count", "product_id").collect()
    rare, common = products[0].product_id, products[-1].product_id
    assert 1 < files.where(F.col("product_id") == common).select("file").distinct().count() <= every / 2
    day = files.agg(F.min("day")).first()[0]
    assert files.where(F.col("day") == day).select("file").distinct().count() <= every / 2
    assert rows_scanned(stored.where(F.col("product_id") == rare).select("transaction_id")) < total / 4
