"""Jobs over a folder of tables that follow or repair what later loads change."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.operators import revisions as V
from tillroll.operators.cleaning import cancelled_lines, clean
from tillroll.operators.repair import drop_repeated_loads, rebuild_customers
from tillroll.plans.loading import export_files, load_batch
from tillroll.plans.reference_sql import cents, clean_ctes, exact_price, nz
from tillroll.plans.warehouse import ROLLUP, Warehouse
from tillroll.plans.warehouse_jobs import open_warehouse
from tillroll.session import checkpoint_lines, load_time, new_run_folder
from tillroll.sources.tables import read_lines, read_star


def run_cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What customers cancel per month, against the sales they can have cancelled."""
    raw = read_lines(spark, tables_dir)
    sales = clean(raw).select("customer_id", "stock_code", "invoice_date", "year", "month", "quantity", "unit_price")
    return V.cancellation_rates(checkpoint_lines(cancelled_lines(raw)), checkpoint_lines(sales))


def run_late_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each export file revises months that earlier files closed."""
    raw = read_lines(spark, tables_dir)
    return V.late_lines(raw, clean(raw, within=("file_name",)))


def run_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock codes whose stored price moves from one export file to the next."""
    lines = clean(read_lines(spark, tables_dir), within=("file_name",))
    return checkpoint_lines(V.price_changes(read_star(spark, tables_dir).products, lines))


def run_repair_repeated_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table without copies from repeated loads, stored with a rollup that agrees with it."""
    star = read_star(spark, tables_dir)
    warehouse = Warehouse(spark, new_run_folder(spark, "repair"), replace(star, facts=star.facts.where("false")), new=True)
    warehouse.write_facts(drop_repeated_loads(star.facts))
    warehouse.refresh_monthly()
    return warehouse.facts().drop("batch_id")


def run_rebuild_customer_figures(spark: SparkSession, tables_dir: str, load_ts: datetime | None = None) -> DataFrame:
    """The stored customers with figures over all facts, not the last batch's alone."""
    warehouse = open_warehouse(spark, tables_dir, "customer-figures")
    return warehouse.replace("dim_customers", rebuild_customers(warehouse.table("dim_customers"), warehouse.facts(), load_time(load_ts)))


def run_refresh_touched_months(spark: SparkSession, tables_dir: str, load_ts: datetime | None = None) -> DataFrame:
    """The monthly rollup after loading each export file, with the last file that touched each month."""
    warehouse = open_warehouse(spark, tables_dir, "touched-months")
    warehouse.refresh_monthly()
    raw = read_lines(spark, tables_dir)
    for name in export_files(raw):
        load_batch(raw.where(F.col("file_name") == name), warehouse, load_ts, batch_id=name)
    month = F.struct("year", "month", "month_name")
    # Files and days first: the join with dates then sees a few rows per file.
    days = warehouse.facts().where("batch_id IS NOT NULL").groupBy("date_id").agg(F.max("batch_id").alias("batch_id"))
    files = days.join(warehouse.table("dim_dates"), "date_id").groupBy(month.alias("touched")).agg(F.max("batch_id").alias("last_file"))
    return warehouse.table(ROLLUP).join(files, month == F.col("touched"), "left").drop("touched")


# ---------------------------------------------------------------------------
# DuckDB reference SQL for the jobs above.

_BY_FILE = f"WITH {clean_ctes(partition_extra='file_name')}"

CANCELLATION_RATES_SQL = f"""WITH {clean_ctes()},
cancelled AS (
  SELECT line_id, CAST(customer_id AS BIGINT) AS customer_id, stock_code, strptime(invoice_date, '%m/%d/%Y %H:%M') AS t,
         CASE WHEN unit_price IS NULL OR isnan(unit_price) THEN 0 ELSE -CAST(quantity AS DECIMAL(10,0)) * {cents('unit_price')} END AS value
  FROM dedup WHERE customer_id IS NOT NULL AND description IS NOT NULL AND starts_with(invoice_no, 'C')),
pairs AS (
  SELECT x.line_id AS cancelled_line, year(x.t) AS year, month(x.t) AS month, x.customer_id, c.line_id, c.stored_amount
  FROM cancelled x JOIN clean c ON c.customer_id = x.customer_id AND c.stock_code = x.stock_code AND c.invoice_date <= x.t),
sales AS (
  SELECT year, month, customer_id, sum(stored_amount) AS total
  FROM (SELECT DISTINCT year, month, customer_id, line_id, stored_amount FROM pairs) GROUP BY ALL),
lines AS (
  SELECT year(t) AS year, month(t) AS month, customer_id, count(*) AS cancelled_lines, sum(value) AS cancelled_value,
         count(*) FILTER (WHERE line_id IN (SELECT cancelled_line FROM pairs)) AS matched_lines,
         coalesce(sum(value) FILTER (WHERE line_id IN (SELECT cancelled_line FROM pairs)), 0) AS matched_value
  FROM cancelled GROUP BY ALL)
SELECT l.year, l.month, l.customer_id, cancelled_lines, CAST(cancelled_value AS DECIMAL(22,2)) AS cancelled_value, matched_lines,
       CAST(matched_value AS DECIMAL(22,2)) AS matched_value, CAST(coalesce(total, 0) AS DECIMAL(22,2)) AS sales_value,
       CAST(matched_value AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) AS cancellation_rate
FROM lines l LEFT JOIN sales s ON s.year = l.year AND s.month = l.month AND s.customer_id = l.customer_id
"""

_FILE_MONTH = "strptime(regexp_extract(file_name, '([0-9]{4}_[0-9]{2})[.]csv', 1), '%Y_%m')"

LATE_LINES_SQL = f"""{_BY_FILE},
files AS (
  SELECT file_name, count(*) AS lines_read,
         count(*) FILTER (WHERE strptime({nz('invoice_date')}, '%m/%d/%Y %H:%M') < {_FILE_MONTH}) AS late_lines
  FROM invoice_lines GROUP BY file_name),
late AS (
  SELECT file_name, count(*) AS n, sum(stored_amount) AS revenue, count(DISTINCT date_trunc('month', invoice_date)) AS months
  FROM clean WHERE invoice_date < {_FILE_MONTH} GROUP BY file_name)
SELECT f.file_name, lines_read, late_lines, coalesce(n, 0) AS late_clean_lines,
       CAST(coalesce(revenue, 0) AS DECIMAL(22,2)) AS late_revenue, coalesce(months, 0) AS revised_months
FROM files f LEFT JOIN late l ON l.file_name = f.file_name
"""

PRICE_CHANGES_SQL = f"""{_BY_FILE},
figures AS (
  SELECT file_name, stock_code, CAST(sum({exact_price('unit_price')}) * 1000000 AS HUGEINT) AS micros, count(*) AS n
  FROM clean WHERE stock_code IS NOT NULL GROUP BY ALL),
versions AS (
  SELECT file_name, stock_code, CAST(CAST((2 * micros + 10000 * n) // (20000 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS price FROM figures
  UNION ALL
  SELECT NULL, stock_code, price FROM (
    SELECT stock_code, unit_price AS price, row_number() OVER (PARTITION BY stock_code ORDER BY product_id) AS nth FROM warehouse_products)
  WHERE nth = 1),
steps AS (SELECT *, lag(price) OVER (PARTITION BY stock_code ORDER BY file_name NULLS FIRST) AS old_price FROM versions)
SELECT file_name, stock_code, old_price, price AS new_price FROM steps WHERE file_name IS NOT NULL AND old_price <> price
"""

REPAIRED_FACTS_SQL = """
SELECT * EXCLUDE (first_day) FROM (
  SELECT *, min(CAST(created_at AS DATE)) OVER (
    PARTITION BY invoice_no, customer_id, product_id, date_id, invoice_date, quantity, unit_price, total_amount) AS first_day
  FROM warehouse_facts)
WHERE created_at IS NULL OR CAST(created_at AS DATE) = first_day
"""

ROLLUP_AFTER_FILES_SQL = f"""{_BY_FILE},
facts AS (
  SELECT d.year, d.month, d.month_name, f.customer_id, f.invoice_no, f.total_amount, f.quantity, NULL AS file_name
  FROM warehouse_facts f JOIN warehouse_dates d ON d.date_id = f.date_id
  UNION ALL
  SELECT CASE WHEN d.date_id IS NULL THEN year(c.invoice_date) ELSE d.year END,
         CASE WHEN d.date_id IS NULL THEN month(c.invoice_date) ELSE d.month END,
         CASE WHEN d.date_id IS NULL THEN strftime(c.invoice_date, '%B') ELSE d.month_name END,
         c.customer_id, c.invoice_no, c.stored_amount, c.quantity, c.file_name
  FROM clean c LEFT JOIN warehouse_dates d ON d.full_date = CAST(c.invoice_date AS DATE) WHERE c.stock_code IS NOT NULL)
SELECT year, month, month_name, count(DISTINCT customer_id) AS unique_customers, count(DISTINCT invoice_no) AS total_orders,
       count(*) AS total_items, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_transaction_value, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       max(file_name) AS last_file
FROM facts GROUP BY year, month, month_name
"""

REBUILT_CUSTOMERS_SQL = """
SELECT c.customer_id, c.country, CAST(min(f.invoice_date) AS DATE) AS first_purchase_date,
       CAST(max(f.invoice_date) AS DATE) AS last_purchase_date, CAST(count(DISTINCT f.invoice_no) AS INTEGER) AS total_orders,
       CAST(coalesce(sum(f.total_amount), 0) AS DECIMAL(12,2)) AS lifetime_value, c.created_at
FROM warehouse_customers c LEFT JOIN warehouse_facts f ON f.customer_id = c.customer_id
GROUP BY c.customer_id, c.country, c.created_at
"""
