"""Shared fixtures: one local Spark session, the test tables and DuckDB views over them."""

from __future__ import annotations

import os

import duckdb
import pytest

from tillroll.session import build_session

TABLES = [
    "invoice_lines",
    "categories",
    "product_categories",
    "warehouse_dates",
    "warehouse_customers",
    "warehouse_products",
    "warehouse_facts",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def tables_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1) or of the odd copy (odd)."""
    root = data_root()
    path = os.path.join(root, scale)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), scale)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {scale}")
    return path


@pytest.fixture(scope="session")
def spark():
    yield build_session("local[4]", shuffle_partitions=8)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
