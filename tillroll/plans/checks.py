"""Profiling and data-quality jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import quality as Q
from tillroll.plans.loading import planned_measures
from tillroll.plans.reference_sql import clean_ctes, nz
from tillroll.session import checkpoint_lines
from tillroll.sources.tables import read_lines, read_star


def run_profile_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.profile_shape(read_lines(spark, tables_dir))


def run_profile_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.null_counts(read_lines(spark, tables_dir))


def run_profile_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checkpoint_lines(Q.duplicate_count(read_lines(spark, tables_dir)))


def run_profile_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.distinct_counts(read_lines(spark, tables_dir))


def run_approx_profile_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.distinct_counts(read_lines(spark, tables_dir), approximate=True)


def run_profile_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.date_range(read_lines(spark, tables_dir))


def run_warehouse_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = read_star(spark, tables_dir)
    return Q.validate(star.facts, star.customers, star.products)


def run_validate_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation of the warehouse that loading every raw line would leave."""
    return planned_measures(read_lines(spark, tables_dir), read_star(spark, tables_dir))


def run_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_star(spark, tables_dir)
    return Q.check_constraints(s.customers, s.products, s.dates, s.facts)


def run_foreign_key_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_star(spark, tables_dir)
    return Q.find_orphans(s.facts, s.customers, s.products, s.dates)


def run_repeated_load_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.repeated_loads(read_star(spark, tables_dir).facts)


# ---------------------------------------------------------------------------
# DuckDB reference SQL for the checks.

_TEXT = ["invoice_no", "stock_code", "description", "invoice_date", "customer_id", "country"]
_COLS = ["line_id", "file_name", "invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country"]


def _missing(col: str) -> str:
    test = f"{nz(col)} IS NULL" if col in _TEXT else f"{col} IS NULL"
    return f"SELECT '{col}' AS column_name, count(*) FILTER (WHERE {test}) AS null_count FROM invoice_lines"


NULL_COUNTS_SQL = "\nUNION ALL ".join(_missing(c) for c in _COLS)

DUPLICATE_LINES_SQL = f"""
SELECT CAST(count(*) - (SELECT count(*) FROM (
  SELECT DISTINCT {nz('invoice_no')}, {nz('stock_code')}, {nz('description')}, quantity, {nz('invoice_date')},
         unit_price, {nz('customer_id')}, {nz('country')} FROM invoice_lines)) AS BIGINT) AS duplicate_rows
FROM invoice_lines
"""

DISTINCT_VALUES_SQL = f"""
SELECT count(DISTINCT {nz('customer_id')}) AS unique_customers, count(DISTINCT {nz('stock_code')}) AS unique_products,
       count(DISTINCT {nz('country')}) AS unique_countries
FROM invoice_lines
"""

DATE_RANGE_SQL = f"""
SELECT min({nz('invoice_date')}) AS min_text, max({nz('invoice_date')}) AS max_text,
       min(strptime({nz('invoice_date')}, '%m/%d/%Y %H:%M')) AS min_date,
       max(strptime({nz('invoice_date')}, '%m/%d/%Y %H:%M')) AS max_date
FROM invoice_lines
"""

STORED_WAREHOUSE_MEASURES_SQL = """
SELECT count(*) AS transaction_count, (SELECT count(*) FROM warehouse_customers) AS customer_count,
       (SELECT count(*) FROM warehouse_products) AS product_count,
       count(*) FILTER (WHERE total_amount < 0) AS negative_amounts,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       min(invoice_date) AS first_invoice, max(invoice_date) AS last_invoice
FROM warehouse_facts
"""

LOADED_WAREHOUSE_MEASURES_SQL = f"""WITH {clean_ctes()},
all_facts AS (
  SELECT invoice_date, total_amount FROM warehouse_facts
  UNION ALL SELECT invoice_date, CAST(stored_amount AS DECIMAL(12,2)) FROM clean)
SELECT count(*) AS transaction_count,
       (SELECT count(*) FROM (SELECT customer_id FROM warehouse_customers
                              UNION SELECT CAST(customer_id AS BIGINT) FROM clean)) AS customer_count,
       (SELECT count(*) FROM (SELECT stock_code FROM warehouse_products UNION SELECT stock_code FROM clean)) AS product_count,
       count(*) FILTER (WHERE total_amount < 0) AS negative_amounts,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       min(invoice_date) AS first_invoice, max(invoice_date) AS last_invoice
FROM all_facts
"""


def _key_rule(table: str, label: str, name: str, key: str) -> str:
    return f"""SELECT '{label}' AS table_name, '{name}' AS constraint_name,
  CAST(coalesce(sum(CASE WHEN k IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations
  FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY {key})"""


def _count_rule(table: str, label: str, name: str, breach: str) -> str:
    return f"SELECT '{label}', '{name}', CAST(count(*) FILTER (WHERE {breach}) AS BIGINT) FROM {table}"


CONSTRAINT_BREACHES_SQL = "\nUNION ALL ".join(
    [
        _key_rule("warehouse_customers", "dim_customers", "pk_customer_id", "customer_id"),
        _count_rule("warehouse_customers", "dim_customers", "country_length", "length(country) > 50"),
        _key_rule("warehouse_products", "dim_products", "pk_product_id", "product_id"),
        _key_rule("warehouse_products", "dim_products", "stock_code_unique", "stock_code"),
        _count_rule("warehouse_products", "dim_products", "stock_code_length", "length(stock_code) > 50"),
        _key_rule("warehouse_dates", "dim_dates", "pk_date_id", "date_id"),
        _key_rule("warehouse_dates", "dim_dates", "full_date_unique", "full_date"),
        _count_rule("warehouse_dates", "dim_dates", "name_length", "length(month_name) > 20 OR length(day_name) > 20"),
        _key_rule("warehouse_facts", "fact_transactions", "pk_transaction_id", "transaction_id"),
        _count_rule(
            "warehouse_facts",
            "fact_transactions",
            "not_null",
            "invoice_no IS NULL OR invoice_date IS NULL OR quantity IS NULL OR unit_price IS NULL",
        ),
        _count_rule("warehouse_facts", "fact_transactions", "quantity_positive", "quantity <= 0"),
        _count_rule("warehouse_facts", "fact_transactions", "invoice_length", "length(invoice_no) > 50"),
        _count_rule("warehouse_facts", "fact_transactions", "amount_matches", "total_amount IS DISTINCT FROM quantity * unit_price"),
    ]
)

ORPHAN_KEYS_SQL = """
SELECT 'customer_id' AS fk_column, count(*) AS orphans FROM warehouse_facts
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM warehouse_customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'product_id', count(*) FROM warehouse_facts
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM warehouse_products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'date_id', count(*) FROM warehouse_facts
  WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM warehouse_dates WHERE date_id IS NOT NULL)
"""

REPEATED_FACTS_BY_MONTH_SQL = """
SELECT year, month, CAST(sum(n) AS BIGINT) AS fact_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM (SELECT year(invoice_date) AS year, month(invoice_date) AS month, count(*) AS n
      FROM warehouse_facts
      GROUP BY year(invoice_date), month(invoice_date), invoice_no, customer_id, product_id, date_id, invoice_date,
               quantity, unit_price, total_amount)
GROUP BY year, month ORDER BY year, month
"""
