"""Estimates stay close to the exact counts, and the shape of raw lines is told as stored."""

from __future__ import annotations

import pytest

from tests.conftest import duck, tables_dir
from tillroll.plans import checks, reporting


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_estimated_counts_are_close(spark, scale):
    folder = tables_dir(scale)
    exact = checks.run_profile_cardinality(spark, folder).first().asDict()
    assert checks.run_approx_profile_cardinality(spark, folder).first().asDict() == pytest.approx(exact, rel=0.05)
    months = {(y, m): n for y, m, n in duck(folder).sql("SELECT d.year, d.month, count(DISTINCT customer_id) FROM warehouse_facts JOIN warehouse_dates d USING (date_id) GROUP BY ALL").fetchall()}
    assert {(r.year, r.month): r.approx_customers for r in reporting.run_approx_monthly_customers(spark, folder).collect()} == pytest.approx(months, rel=0.05)


def test_shape_lists_every_column(spark):
    folder = tables_dir("sf0.001")
    described = duck(folder).sql("DESCRIBE invoice_lines").fetchall()
    count = duck(folder).sql("SELECT count(*) FROM invoice_lines").fetchall()[0][0]
    types = {"BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DOUBLE": "double"}
    shape = [(r.position, r.column_name, r.data_type, r.row_count) for r in checks.run_profile_shape(spark, folder).collect()]
    assert shape == [(i, name, types[kind], count) for i, (name, kind, *_) in enumerate(described, 1)]
