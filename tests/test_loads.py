"""Loads and reports on small hand-made tables: split exports, empty batches, broken-off writes, many product codes."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tillroll.operators.reports import revenue_mom, revenue_yoy
from tillroll.operators.sequence import number_by_order
from tillroll.plans.loading import load_batch
from tillroll.plans.warehouse import Warehouse, empty_star
from tillroll.session import new_run_folder
from tillroll.sources.csv import read_transactions
from tillroll.sources.tables import read_lines
from tillroll.streaming.loads import start_stream_load, stream_load_report

TS = datetime(2024, 7, 1)


def test_codes_with_attributes_are_numbered_in_order(spark):
    codes = spark.range(200_000).select(F.lpad(F.col("id").cast("string"), 7, "0").alias("code"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    numbered = number_by_order(codes.repartition(7), ["code"], "id")
    wrong = numbered.where(F.col("id") != F.col("code").cast("long") + 1).count()
    assert (numbered.count(), wrong) == (200_000, 0)


def test_month_with_two_names_is_one_month(spark):
    rows = [(2023, 2, "February", 10), (2024, 2, "February", 30), (2024, 2, None, 10), (2024, 3, None, 5)]
    monthly = spark.createDataFrame(rows, "year int, month int, month_name string, r int").withColumn("total_revenue", F.col("r").cast("decimal(22,2)"))
    yoy = {(r.year, r.month): (r.month_name, r.total_revenue, r.prev_year_revenue, r.yoy_growth_pct) for r in revenue_yoy(monthly).collect()}
    assert yoy == {(2023, 2): ("February", 10, None, None), (2024, 2): ("February", 40, 10, 300.0), (2024, 3): (None, 5, None, None)}
    assert sorted((r.year, r.month, r.prev_month_revenue) for r in revenue_mom(monthly).collect() if r.prev_month_revenue) == [(2024, 2, 10), (2024, 3, 40)]


def test_reloading_a_batch_as_empty_removes_its_facts(spark):
    lines = read_lines(spark, tables_dir("sf0.001")).limit(200)
    root = new_run_folder(spark, "empty-batch")
    warehouse = Warehouse(spark, root, empty_star(spark), new=True)
    assert load_batch(lines, warehouse, TS, batch_id="a")["transactions_loaded"] > 0
    none = load_batch(lines.withColumn("invoice_no", F.lit("C1")), warehouse, TS, batch_id="a")
    assert (none["rows_extracted"], none["rows_after_cleaning"], none["transactions_loaded"]) == (200, 0, 0)
    assert Warehouse(spark, root, empty_star(spark)).facts().count() == 0


def test_facts_without_a_commit_are_invisible(spark, monkeypatch):
    lines = read_lines(spark, tables_dir("sf0.001")).limit(200)
    root = new_run_folder(spark, "broken-off")
    warehouse = Warehouse(spark, root, empty_star(spark), new=True)
    first = load_batch(lines, warehouse, TS)["transactions_loaded"]

    def stop(*args, **entry):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "_commit", stop)
        with pytest.raises(RuntimeError):
            load_batch(lines, warehouse, TS)
    again = Warehouse(spark, root, empty_star(spark))
    assert again.facts().count() == first
    load_batch(lines, again, TS)
    assert again.facts().count() == again.facts().select("transaction_id").distinct().count() == 2 * first


def test_export_in_several_part_files_is_loaded_whole(spark):
    name = "exports/invoices_2024_06.csv"
    lines = read_lines(spark, tables_dir("sf0.001")).where(F.col("file_name") == name)
    reports = []
    for parts in (1, 3):
        base = new_run_folder(spark, "parts")
        lines.repartition(parts).write.parquet(f"{base}/landing")
        start_stream_load(spark, f"{base}/landing", f"{base}/warehouse", empty_star(spark), f"{base}/progress", TS).awaitTermination()
        reports.append([tuple(r) for r in stream_load_report(spark, f"{base}/warehouse", empty_star(spark)).collect()])
    assert reports[0] == reports[1] and reports[0][0][1] == lines.count()


HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"


def test_bad_bytes_go_before_markers_and_numbers(spark, tmp_path):
    # The stray bytes are put in on purpose.
    (tmp_path / "a.csv").write_bytes(HEADER.encode() + b"1,A,NA\xff,5\xff,6/2/2024 7:00,1.5,12,UK\n")
    row = read_transactions(spark, str(tmp_path)).first()
    assert (row.description, row.quantity) == (None, 5)


def test_files_with_different_headers_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + "1,A,x,5,6/2/2024 7:00,1.5,12,UK\n")
    (tmp_path / "b.csv").write_text(HEADER.replace("InvoiceNo,StockCode", "StockCode,InvoiceNo") + "B,2,x,5,6/2/2024 7:00,1.5,12,UK\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_transactions(spark, str(tmp_path)).collect()
