"""Cleaning and batch-dimension jobs over a folder of tables.

Each job takes the session and the folder holding `invoice_lines.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.functions.calendar import parse_invoice_time
from tillroll.functions.money import line_amount
from tillroll.functions.text import normalize_description, null_if_token, strip_space
from tillroll.operators import cleaning as C
from tillroll.operators.dimensions import build_customers, build_dates, build_products
from tillroll.plans.reference_sql import cents, clean_ctes, exact_price, nz, strip, upper_full
from tillroll.session import checkpoint_lines, store_lines
from tillroll.sources.tables import read_lines


def run_dedup_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_lines(C.drop_exact_duplicates(read_lines(spark, tables_dir)))


def run_drop_null_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.require(read_lines(spark, tables_dir), "customer_id")


def run_drop_null_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.require(read_lines(spark, tables_dir), "description")


def run_cast_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cast_types(read_lines(spark, tables_dir))


def run_drop_cancelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.drop_cancelled(read_lines(spark, tables_dir))


def run_filter_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.keep_positive(read_lines(spark, tables_dir))


def run_filter_quantity_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cap_quantity(read_lines(spark, tables_dir))


def run_line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_lines(spark, tables_dir)
    return raw.select("line_id", line_amount(F.col("quantity"), F.col("unit_price")).alias("total_amount"))


def run_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_lines(spark, tables_dir)
    parsed = raw.select("line_id", parse_invoice_time(null_if_token(F.col("invoice_date"))).alias("invoice_date"))
    return C.with_time_features(parsed).drop("invoice_date")


def run_normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_lines(spark, tables_dir)
    return raw.select(
        "line_id",
        normalize_description(null_if_token(F.col("description"))).alias("description"),
        strip_space(null_if_token(F.col("country"))).alias("country"),
    )


def run_clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_lines(C.clean(read_lines(spark, tables_dir)))


def run_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_lines(C.rejected_lines(read_lines(spark, tables_dir)))


def run_cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checkpoint_lines(C.cleaning_funnel(read_lines(spark, tables_dir)))


def run_stored_total_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.stored_amounts(C.clean(read_lines(spark, tables_dir)))


def run_dim_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_dates(C.clean(read_lines(spark, tables_dir)))


def run_dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_customers(C.clean(read_lines(spark, tables_dir)))


def run_dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_products(C.clean(read_lines(spark, tables_dir)))


# ---------------------------------------------------------------------------
# DuckDB reference SQL for the jobs above, over the table invoice_lines.

_CLEAN = "WITH " + clean_ctes()
_RAW_COLS = "line_id, file_name, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"

FIRST_OF_EQUAL_LINES_SQL = f"""
SELECT {_RAW_COLS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY {nz('invoice_no')}, {nz('stock_code')}, {nz('description')}, quantity, {nz('invoice_date')},
                 unit_price, {nz('customer_id')}, {nz('country')} ORDER BY line_id) AS rn
  FROM invoice_lines) WHERE rn = 1
"""

LINES_WITH_CUSTOMER_SQL = f"SELECT * FROM invoice_lines WHERE {nz('customer_id')} IS NOT NULL"

LINES_WITH_DESCRIPTION_SQL = f"SELECT * FROM invoice_lines WHERE {nz('description')} IS NOT NULL"

TYPED_FIELDS_SQL = f"""
SELECT line_id, strptime({nz('invoice_date')}, '%m/%d/%Y %H:%M') AS invoice_date,
       CAST({nz('customer_id')} AS INTEGER) AS customer_id, quantity, unit_price
FROM invoice_lines
"""

NOT_CANCELLED_SQL = "SELECT * FROM invoice_lines WHERE NOT coalesce(starts_with(invoice_no, 'C'), false)"

POSITIVE_LINES_SQL = "SELECT * FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)"

WITHIN_QUANTITY_CAP_SQL = "SELECT * FROM invoice_lines WHERE quantity <= 10000"

LINE_AMOUNTS_SQL = f"""
SELECT line_id, CAST(CAST(quantity AS DECIMAL(18,0)) * {exact_price('unit_price')} AS DECIMAL(38,6)) AS total_amount
FROM invoice_lines
"""

TIME_FEATURES_SQL = f"""
SELECT line_id, year(t) AS year, month(t) AS month, day(t) AS day, isodow(t) - 1 AS day_of_week, hour(t) AS hour
FROM (SELECT line_id, strptime({nz('invoice_date')}, '%m/%d/%Y %H:%M') AS t FROM invoice_lines)
"""

NORMALIZED_TEXT_SQL = f"""
SELECT line_id, {upper_full(strip(nz('description')))} AS description, {strip(nz('country'))} AS country
FROM invoice_lines
"""

CLEAN_LINES_SQL = f"""{_CLEAN}
SELECT line_id, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       total_amount, year(invoice_date) AS year, month(invoice_date) AS month, day(invoice_date) AS day,
       isodow(invoice_date) - 1 AS day_of_week, hour(invoice_date) AS hour
FROM clean
"""

_RULED = f"""{_CLEAN},
ruled AS (
  SELECT line_id,
    CASE WHEN customer_id IS NULL THEN 'missing_customer'
         WHEN description IS NULL THEN 'missing_description'
         WHEN coalesce(starts_with(invoice_no, 'C'), false) THEN 'cancelled'
         WHEN NOT coalesce(quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price), false) THEN 'not_positive'
         WHEN quantity > 10000 THEN 'over_quantity_cap' END AS rule
  FROM dedup)"""

REJECTED_LINES_SQL = f"""{_RULED}
SELECT line_id, 'duplicate' AS rule FROM raw_n WHERE line_id NOT IN (SELECT line_id FROM dedup)
UNION ALL
SELECT line_id, rule FROM ruled WHERE rule IS NOT NULL
"""

CLEANING_FUNNEL_SQL = f"""{_RULED},
counts AS (
  SELECT (SELECT count(*) FROM raw_n) AS raw, count(*) AS deduped,
         count(*) FILTER (WHERE rule = 'missing_customer') AS r2,
         count(*) FILTER (WHERE rule = 'missing_description') AS r3,
         count(*) FILTER (WHERE rule = 'cancelled') AS r4,
         count(*) FILTER (WHERE rule = 'not_positive') AS r5,
         count(*) FILTER (WHERE rule = 'over_quantity_cap') AS r6
  FROM ruled),
stages AS (
  SELECT 0 AS stage, 'raw' AS rule, raw AS rows_after, 0 AS rows_removed, raw FROM counts
  UNION ALL SELECT 1, 'duplicate', deduped, raw - deduped, raw FROM counts
  UNION ALL SELECT 2, 'missing_customer', deduped - r2, r2, raw FROM counts
  UNION ALL SELECT 3, 'missing_description', deduped - r2 - r3, r3, raw FROM counts
  UNION ALL SELECT 4, 'cancelled', deduped - r2 - r3 - r4, r4, raw FROM counts
  UNION ALL SELECT 5, 'not_positive', deduped - r2 - r3 - r4 - r5, r5, raw FROM counts
  UNION ALL SELECT 6, 'over_quantity_cap', deduped - r2 - r3 - r4 - r5 - r6, r6, raw FROM counts)
SELECT CAST(stage AS INTEGER) AS stage, rule, CAST(rows_after AS BIGINT) AS rows_after,
       CAST(rows_removed AS BIGINT) AS rows_removed,
       CAST(CAST(((2 * rows_after * 10000 + raw) // (2 * raw)) AS DECIMAL(38,0)) * 0.01 AS DOUBLE) AS pct_retained
FROM stages
"""

STORED_AMOUNTS_SQL = f"""{_CLEAN}
SELECT line_id, {cents('unit_price')} AS unit_price, CAST(stored_amount AS DECIMAL(12,2)) AS total_amount FROM clean
"""

BATCH_DATES_SQL = f"""{_CLEAN}
SELECT row_number() OVER (ORDER BY first_line) AS date_id, full_date, year(full_date) AS year,
       quarter(full_date) AS quarter, month(full_date) AS month, strftime(full_date, '%B') AS month_name,
       weekofyear(full_date) AS week, day(full_date) AS day_of_month, isodow(full_date) - 1 AS day_of_week,
       strftime(full_date, '%A') AS day_name, isodow(full_date) IN (6, 7) AS is_weekend
FROM (SELECT CAST(invoice_date AS DATE) AS full_date, min(line_id) AS first_line FROM clean GROUP BY 1)
"""

BATCH_CUSTOMERS_SQL = f"""{_CLEAN}
SELECT CAST(customer_id AS BIGINT) AS customer_id,
       arg_min(country, line_id) FILTER (WHERE country IS NOT NULL) AS country,
       CAST(min(invoice_date) AS DATE) AS first_purchase_date, CAST(max(invoice_date) AS DATE) AS last_purchase_date,
       CAST(count(DISTINCT invoice_no) AS INTEGER) AS total_orders,
       CAST(round(sum(total_amount), 2) AS DECIMAL(12,2)) AS lifetime_value
FROM clean GROUP BY customer_id
"""

BATCH_PRODUCTS_SQL = f"""{_CLEAN}
SELECT row_number() OVER (ORDER BY stock_code) AS product_id, stock_code, description,
       CAST(CAST((2 * micros + 10000 * n) // (20000 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS unit_price
FROM (
  SELECT stock_code, arg_min(description, line_id) FILTER (WHERE description IS NOT NULL) AS description,
         CAST(sum({exact_price('unit_price')}) * 1000000 AS HUGEINT) AS micros, count(*) AS n
  FROM clean GROUP BY stock_code)
"""
