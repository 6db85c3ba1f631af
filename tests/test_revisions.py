"""Jobs that follow or repair what later loads change, against DuckDB and on hand-made facts."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.compare import assert_same_rows, rows_of
from tests.conftest import duck, tables_dir
from tillroll.operators.repair import drop_repeated_loads
from tillroll.plans import revisions
from tillroll.plans.warehouse import FACTS_DDL

PAIRS = {
    "cancellation rate": (revisions.run_cancellation_rate, revisions.CANCELLATION_RATES_SQL),
    "late lines": (revisions.run_late_invoice_lines, revisions.LATE_LINES_SQL),
    "price changes": (revisions.run_price_changes, revisions.PRICE_CHANGES_SQL),
    "repaired facts": (revisions.run_repair_repeated_loads, revisions.REPAIRED_FACTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = PAIRS[name]
    df = job(spark, tables_dir(scale))
    expected = duck(tables_dir(scale)).sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(rows_of(df), expected.fetchall(), df.columns)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rebuilt_customers_match_reference_sql(spark, scale):
    now = datetime(2024, 5, 1, 12)
    df = revisions.run_rebuild_customer_figures(spark, tables_dir(scale), now)
    assert [r[0] for r in df.select("updated_at").distinct().collect()] == [now]
    expected = duck(tables_dir(scale)).sql(revisions.REBUILT_CUSTOMERS_SQL)
    figures = df.drop("updated_at")
    assert figures.columns == expected.columns
    assert_same_rows(rows_of(figures), expected.fetchall(), figures.columns)


def test_refresh_of_touched_months_equals_a_full_one(spark):
    df = revisions.run_refresh_touched_months(spark, tables_dir("sf0.001"))
    expected = duck(tables_dir("sf0.001")).sql(revisions.ROLLUP_AFTER_FILES_SQL)
    assert df.columns == expected.columns
    assert_same_rows(rows_of(df), expected.fetchall(), df.columns)


def test_repair_keeps_equal_lines_of_one_load(spark):
    sold = datetime(2024, 1, 2, 9)

    def fact(key, loaded, customer=None):
        return (key, "1", customer, 1, 1, sold, 1, None, None, loaded)

    first, later = datetime(2024, 2, 1, 8), datetime(2024, 2, 2, 8)
    rows = [fact(1, first), fact(2, first), fact(3, later), fact(4, None), fact(5, later, customer=7)]
    kept = drop_repeated_loads(spark.createDataFrame(rows, FACTS_DDL))
    assert sorted(r.transaction_id for r in kept.collect()) == [1, 2, 4, 5]
    assert drop_repeated_loads(kept).count() == 4
