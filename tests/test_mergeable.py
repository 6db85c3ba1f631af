"""Totals and monthly parts of loads add up to what one pass over all facts gives."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from tests.conftest import tables_dir
from tillroll.operators.quality import validate
from tillroll.operators.reports import monthly_metrics
from tillroll.operators.rollup import merge_monthly_parts, monthly_parts
from tillroll.plans.loading import load_batch, planned_measures
from tillroll.plans.warehouse import FACTS_DDL, Warehouse
from tillroll.session import new_run_folder
from tillroll.sources.tables import read_lines, read_star

TS = datetime(2024, 7, 1)


def same(actual, expected) -> None:
    assert actual.columns == expected.columns
    assert_same_rows(rows_of(actual), rows_of(expected), actual.columns)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_monthly_parts_add_up(spark, scale):
    star = read_star(spark, tables_dir(scale))
    parts = [monthly_parts(star.facts.where(F.pmod("transaction_id", F.lit(3)) == k), star.dates) for k in range(3)]
    same(merge_monthly_parts(parts[0].unionByName(parts[1]).unionByName(parts[2])), monthly_metrics(star.facts, star.dates))


def test_customers_far_apart_and_missing_ones_are_counted_exactly(spark):
    sold = datetime(2024, 1, 2, 9)
    ids = [1, 1, 32768, 32769, 2**40, -5, 5, None]
    rows = [(k, None if k == 3 else str(k // 2), customer, 1, 1, sold, 2, None, None, sold) for k, customer in enumerate(ids)]
    facts = spark.createDataFrame(rows, FACTS_DDL)
    dates = spark.createDataFrame([(1, 2024, 1, None)], "date_id bigint, year int, month int, month_name string")
    parts = monthly_parts(facts, dates)
    row = merge_monthly_parts(parts.unionByName(parts.where("total_items IS NULL"))).first()
    assert (row.unique_customers, row.total_orders, row.total_items, row.total_quantity, row.total_revenue) == (6, 4, 8, 16, None)
    same(merge_monthly_parts(parts), monthly_metrics(facts, dates))


def test_loads_validate_and_refresh_without_reading_earlier_facts(spark):
    folder = tables_dir("sf0.001")
    seed, raw = read_star(spark, folder), read_lines(spark, folder)
    root = new_run_folder(spark, "mergeable")
    warehouse = Warehouse(spark, root, seed, new=True)
    batches = [raw.where(F.col("file_name") == name) for name in ("exports/invoices_2024_06.csv", "exports/invoices_2024_07.csv")]
    for name, lines in [("a", batches[0]), ("b", batches[1]), ("a", batches[1].limit(50))]:
        load_batch(lines, warehouse, TS, batch_id=name)
    for opened in (warehouse, Warehouse(spark, root, seed)):
        found = opened.validate()
        assert not [f for f in found.inputFiles() if "fact" in f]
        same(found, validate(opened.facts(), opened.table("dim_customers"), opened.table("dim_products")))
        same(opened.table("mv_monthly_metrics"), monthly_metrics(opened.facts(), opened.table("dim_dates")))


def test_planned_measures_equal_those_after_the_load(spark):
    folder = tables_dir("sf0.001")
    warehouse = Warehouse(spark, new_run_folder(spark, "planned"), read_star(spark, folder), new=True)
    planned = planned_measures(read_lines(spark, folder), read_star(spark, folder))
    load_batch(read_lines(spark, folder), warehouse, TS)
    same(planned, warehouse.validate())
