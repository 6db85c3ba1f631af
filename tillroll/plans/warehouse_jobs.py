"""Warehouse jobs over a folder of tables.

Each job opens a new warehouse in its own folder under the shared root, seeded
with the stored tables of the folder it is given (which are only read), and
returns what it stored, read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.calendar import ntz_literal
from tillroll.operators.cleaning import clean
from tillroll.operators.dimensions import build_customers
from tillroll.operators.merge import (
    merge_customers,
    merge_dates,
    merge_products,
    new_product_keys,
    resolve_facts,
)
from tillroll.plans.reference_sql import cents, clean_ctes
from tillroll.plans.loading import counters_frame, load_batch, load_files_as_batches, plan_load
from tillroll.plans.warehouse import Warehouse, write_clustered
from tillroll.session import load_time, new_run_folder, store_lines
from tillroll.sources.tables import read_lines, read_star


def open_warehouse(spark: SparkSession, tables_dir: str, label: str) -> Warehouse:
    return Warehouse(spark, new_run_folder(spark, label), read_star(spark, tables_dir), new=True)


def _clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean lines of a folder, stored once for all uses in a job."""
    return store_lines(clean(read_lines(spark, tables_dir)))


def run_load_run(spark: SparkSession, tables_dir: str, load_ts: datetime | None = None) -> DataFrame:
    """Load every raw line as one batch; returns the run counters."""
    warehouse = open_warehouse(spark, tables_dir, "load")
    return counters_frame(spark, load_batch(read_lines(spark, tables_dir), warehouse, load_ts))


def run_load_batch_rerun(spark: SparkSession, tables_dir: str, load_ts: datetime | None = None) -> DataFrame:
    """Load each export file as a batch, reload the first, and total facts per batch."""
    warehouse = open_warehouse(spark, tables_dir, "batches")
    return load_files_as_batches(read_lines(spark, tables_dir), warehouse, load_ts)


def run_dates_insert_missing(spark: SparkSession, tables_dir: str, load_ts: datetime | None = None) -> DataFrame:
    warehouse = open_warehouse(spark, tables_dir, "dates")
    merged = merge_dates(warehouse.table("dim_dates"), _clean_lines(spark, tables_dir), load_time(load_ts))
    return warehouse.replace("dim_dates", merged)


def run_customers_upsert(spark: SparkSession, tables_dir: str, load_ts: datetime | None = None) -> DataFrame:
    warehouse = open_warehouse(spark, tables_dir, "customers")
    batch = build_customers(_clean_lines(spark, tables_dir))
    merged = merge_customers(warehouse.table("dim_customers"), batch, load_time(load_ts))
    return warehouse.replace("dim_customers", merged)


def run_products_upsert(spark: SparkSession, tables_dir: str, load_ts: datetime | None = None) -> DataFrame:
    warehouse = open_warehouse(spark, tables_dir, "products")
    merged = merge_products(warehouse.table("dim_products"), _clean_lines(spark, tables_dir), load_time(load_ts))
    return warehouse.replace("dim_products", merged)


def run_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids for the stock codes of clean lines that the stored products lack."""
    stored = read_star(spark, tables_dir).products
    return new_product_keys(stored, _clean_lines(spark, tables_dir))


def run_fact_resolve_keys(spark: SparkSession, tables_dir: str, load_ts: datetime | None = None) -> DataFrame:
    """New facts of all raw lines against the dimensions as merged for that batch."""
    star = read_star(spark, tables_dir)
    return plan_load(_clean_lines(spark, tables_dir), star, load_time(load_ts)).new_facts


def run_facts_append(spark: SparkSession, tables_dir: str, load_ts: datetime | None = None) -> DataFrame:
    """The stored fact table after appending the facts of all raw lines."""
    ts = load_time(load_ts)
    warehouse = open_warehouse(spark, tables_dir, "facts")
    star = warehouse.star()
    lines = _clean_lines(spark, tables_dir)
    customers = merge_customers(star.customers, build_customers(lines), ts)
    products = merge_products(star.products, lines, ts)
    dates = merge_dates(star.dates, lines, ts)
    new_facts = resolve_facts(lines, customers, products, dates, warehouse.next_transaction_start())
    warehouse.write_facts(new_facts.withColumn("created_at", ntz_literal(ts)))
    return warehouse.facts().drop("batch_id")


def run_monthly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollup of the stored facts, written over the stored rollup and read back."""
    warehouse = open_warehouse(spark, tables_dir, "rollup")
    return warehouse.refresh_monthly()


def run_clustered_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = read_star(spark, tables_dir).facts
    return write_clustered(facts, f"{new_run_folder(spark, 'clustered')}/fact_transactions")


# ---------------------------------------------------------------------------
# DuckDB reference SQL for the warehouse jobs whose results do not depend on
# the load time.

_NEW_CODES = """
new_codes AS (
  SELECT stock_code, (SELECT coalesce(max(product_id), 0) FROM warehouse_products)
                     + row_number() OVER (ORDER BY stock_code) AS product_id
  FROM (SELECT DISTINCT stock_code FROM clean
        WHERE stock_code NOT IN (SELECT stock_code FROM warehouse_products)))"""

NEW_PRODUCT_KEYS_SQL = f"WITH {clean_ctes()},{_NEW_CODES} SELECT stock_code, product_id FROM new_codes"

RESOLVED_FACTS_SQL = f"""WITH {clean_ctes()},{_NEW_CODES},
product_keys AS (SELECT stock_code, product_id FROM warehouse_products UNION ALL SELECT stock_code, product_id FROM new_codes),
new_days AS (
  SELECT full_date, (SELECT coalesce(max(date_id), 0) FROM warehouse_dates) + row_number() OVER (ORDER BY first_line) AS date_id
  FROM (SELECT CAST(invoice_date AS DATE) AS full_date, min(line_id) AS first_line FROM clean
        WHERE CAST(invoice_date AS DATE) NOT IN (SELECT full_date FROM warehouse_dates) GROUP BY 1)),
date_keys AS (SELECT full_date, date_id FROM warehouse_dates UNION ALL SELECT full_date, date_id FROM new_days)
SELECT (SELECT coalesce(max(transaction_id), 0) FROM warehouse_facts) + row_number() OVER (ORDER BY c.line_id) AS transaction_id,
       c.invoice_no, CAST(c.customer_id AS BIGINT) AS customer_id, k.product_id, d.date_id, c.invoice_date, c.quantity,
       {cents('c.unit_price')} AS unit_price, CAST(c.stored_amount AS DECIMAL(12,2)) AS total_amount
FROM clean c
JOIN product_keys k ON k.stock_code = c.stock_code
JOIN date_keys d ON d.full_date = CAST(c.invoice_date AS DATE)
"""

LOAD_COUNTERS_SQL = f"""WITH {clean_ctes()}
SELECT (SELECT count(*) FROM invoice_lines) AS rows_extracted, (SELECT count(*) FROM clean) AS rows_after_cleaning,
       (SELECT count(DISTINCT CAST(invoice_date AS DATE)) FROM clean) AS dates_loaded,
       (SELECT count(DISTINCT customer_id) FROM clean) AS customers_loaded,
       (SELECT count(DISTINCT stock_code) FROM clean) AS products_loaded,
       (SELECT count(*) FROM clean) AS transactions_loaded
"""

FACTS_PER_BATCH_SQL = f"""WITH {clean_ctes(partition_extra='file_name')}
SELECT CAST(NULL AS VARCHAR) AS batch_id, count(*) AS fact_rows, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM warehouse_facts
UNION ALL
SELECT file_name, count(*), CAST(sum(stored_amount) AS DECIMAL(22,2)) FROM clean GROUP BY file_name
"""

CLUSTERED_FACTS_SQL = "SELECT *, CAST(year(invoice_date) AS INTEGER) AS invoice_year FROM warehouse_facts"
