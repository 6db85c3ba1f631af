"""Report jobs over the stored warehouse in a folder of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import reports as R
from tillroll.plans.reference_sql import growth, money_mean
from tillroll.sources.tables import read_star

# The calendar year the date-range reports cover by default.
REPORT_START = date(2023, 1, 1)
REPORT_END = date(2023, 12, 31)


def run_monthly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = read_star(spark, tables_dir)
    return R.monthly_metrics(star.facts, star.dates).orderBy("year", "month")


def run_revenue_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = read_star(spark, tables_dir)
    return R.revenue_yoy(R.monthly_metrics(star.facts, star.dates)).orderBy("year", "month")


def run_revenue_mom(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = read_star(spark, tables_dir)
    return R.revenue_mom(R.monthly_metrics(star.facts, star.dates)).orderBy("year", "month")


def run_revenue_qoq(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = read_star(spark, tables_dir)
    return R.revenue_qoq(star.facts, star.dates).orderBy("year", "quarter")


def run_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = read_star(spark, tables_dir)
    return R.top_products(star.facts, star.products, star.product_categories, star.categories)


def run_customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.customer_segments(read_star(spark, tables_dir).customers)


def run_country_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = read_star(spark, tables_dir)
    return R.country_performance(star.facts, star.customers)


def run_category_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = read_star(spark, tables_dir)
    return R.category_trends(star.facts, star.products, star.product_categories, star.categories, star.dates)


def run_weekday_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = read_star(spark, tables_dir)
    return R.weekday_sales(star.facts, star.dates)


def run_product_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = read_star(spark, tables_dir)
    return R.product_frequency(star.facts, star.products, REPORT_START, REPORT_END)


def run_facts_between_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.facts_between(read_star(spark, tables_dir).facts, REPORT_START, REPORT_END)


def run_facts_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_star(spark, tables_dir)
    return R.facts_enriched(s.facts, s.dates, s.customers, s.products, s.product_categories, s.categories)


def run_table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_star(spark, tables_dir)
    return R.table_row_counts(s.customers, s.products, s.dates, s.facts)


def run_hot_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest stock codes and customers by share of facts, to watch skew as facts grow."""
    star = read_star(spark, tables_dir)
    return R.hot_keys(star.facts, star.products)


def run_customer_repeat_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers come back within 30, 60 and 90 days, by month of their first purchase."""
    return R.repeat_purchases(read_star(spark, tables_dir).facts).orderBy("year", "month")


def run_approx_monthly_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = read_star(spark, tables_dir)
    return R.approx_monthly_customers(star.facts, star.dates)


# ---------------------------------------------------------------------------
# DuckDB reference SQL for the reports, over the stored warehouse tables.

_MONTHLY = """
SELECT d.year, d.month, d.month_name,
       count(DISTINCT f.customer_id) AS unique_customers, count(DISTINCT f.invoice_no) AS total_orders,
       count(*) AS total_items, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(f.total_amount) AS DOUBLE) / count(*) AS avg_transaction_value,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM warehouse_facts f JOIN warehouse_dates d ON f.date_id = d.date_id
GROUP BY d.year, d.month, d.month_name
"""

_BY_MONTH = f"""
SELECT year, month, min(month_name) AS month_name, CAST(sum(total_revenue) AS DECIMAL(22,2)) AS total_revenue
FROM ({_MONTHLY}) GROUP BY year, month
"""

MONTHLY_METRICS_SQL = _MONTHLY + " ORDER BY year, month"

REVENUE_YOY_SQL = f"""
WITH m AS ({_BY_MONTH}),
l AS (SELECT year, month, month_name, total_revenue,
             lag(total_revenue) OVER (PARTITION BY month ORDER BY year) AS prev_year_revenue FROM m)
SELECT *, {growth('total_revenue', 'prev_year_revenue')} AS yoy_growth_pct FROM l ORDER BY year, month
"""

REVENUE_MOM_SQL = f"""
WITH m AS ({_BY_MONTH}),
l AS (SELECT year, month, total_revenue, lag(total_revenue) OVER (ORDER BY year, month) AS prev_month_revenue FROM m)
SELECT *, {growth('total_revenue', 'prev_month_revenue')} AS mom_growth_pct FROM l ORDER BY year, month
"""

REVENUE_QOQ_SQL = f"""
WITH q AS (
  SELECT d.year, d.quarter, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS total_revenue
  FROM warehouse_facts f JOIN warehouse_dates d ON f.date_id = d.date_id GROUP BY d.year, d.quarter),
l AS (SELECT year, quarter, total_revenue, lag(total_revenue) OVER (ORDER BY year, quarter) AS prev_quarter_revenue FROM q)
SELECT *, {growth('total_revenue', 'prev_quarter_revenue')} AS qoq_growth_pct FROM l ORDER BY year, quarter
"""

_CATEGORISED = """
FROM warehouse_facts f
JOIN warehouse_products p ON f.product_id = p.product_id
JOIN (SELECT DISTINCT stock_code, category_id FROM product_categories) pc ON pc.stock_code = p.stock_code
JOIN categories c ON c.category_id = pc.category_id
"""

TOP_PRODUCTS_SQL = f"""
SELECT p.description AS product_name, c.category_name, count(*) AS times_purchased,
       CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS total_revenue,
       {money_mean('sum(f.total_amount)', 'count(*)')} AS avg_sale_value,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity_sold
{_CATEGORISED}
GROUP BY p.description, c.category_name
ORDER BY total_revenue DESC, product_name ASC NULLS LAST, category_name ASC NULLS LAST
LIMIT 20
"""

CUSTOMER_SEGMENTS_SQL = f"""
SELECT CASE WHEN lifetime_value > 5000 THEN 'VIP' WHEN lifetime_value > 2000 THEN 'Premium'
            WHEN lifetime_value > 500 THEN 'Regular' ELSE 'New' END AS customer_segment,
       count(*) AS customer_count,
       CASE WHEN count(lifetime_value) > 0 THEN {money_mean('sum(lifetime_value)', 'count(lifetime_value)')} END AS avg_spend,
       max(lifetime_value) AS max_spend, min(lifetime_value) AS min_spend
FROM warehouse_customers GROUP BY 1 ORDER BY avg_spend DESC NULLS FIRST
"""

COUNTRY_PERFORMANCE_SQL = f"""
SELECT c.country, count(DISTINCT f.customer_id) AS unique_customers, count(*) AS transaction_count,
       CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS total_revenue,
       {money_mean('sum(f.total_amount)', 'count(*)')} AS avg_transaction_value,
       {money_mean('sum(f.total_amount)', 'count(DISTINCT f.customer_id)')} AS revenue_per_customer
FROM warehouse_facts f JOIN warehouse_customers c ON f.customer_id = c.customer_id
GROUP BY c.country ORDER BY total_revenue DESC
"""

CATEGORY_TRENDS_SQL = f"""
SELECT c.category_name, d.year, d.month, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS monthly_revenue,
       count(*) AS transaction_count
{_CATEGORISED}
JOIN warehouse_dates d ON f.date_id = d.date_id
GROUP BY c.category_name, d.year, d.month ORDER BY 1, 2, 3
"""

WEEKDAY_SALES_SQL = f"""
SELECT d.day_name, count(*) AS transaction_count, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS total_revenue,
       {money_mean('sum(f.total_amount)', 'count(*)')} AS avg_transaction_value,
       count(DISTINCT f.customer_id) AS unique_customers
FROM warehouse_facts f JOIN warehouse_dates d ON f.date_id = d.date_id
GROUP BY d.day_name
ORDER BY list_position(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'], d.day_name)
"""

PRODUCT_FREQUENCY_SQL = """
SELECT p.description AS product_name, count(*) AS purchase_frequency,
       CAST(sum(f.total_amount) AS DOUBLE) / count(*) AS avg_sale_value
FROM warehouse_facts f JOIN warehouse_products p ON f.product_id = p.product_id
WHERE f.invoice_date BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
GROUP BY p.description HAVING count(*) > 5 ORDER BY purchase_frequency DESC
"""

FACTS_IN_RANGE_SQL = """
SELECT * FROM warehouse_facts
WHERE invoice_date BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
"""

ENRICHED_FACTS_SQL = """
SELECT f.transaction_id, f.invoice_no, f.invoice_date, f.quantity, f.total_amount, d.full_date, d.year, d.month,
       d.day_name, c.country, p.stock_code, p.description, cc.category_name
FROM warehouse_facts f
LEFT JOIN warehouse_dates d ON f.date_id = d.date_id
LEFT JOIN warehouse_customers c ON f.customer_id = c.customer_id
LEFT JOIN warehouse_products p ON f.product_id = p.product_id
LEFT JOIN (SELECT pc.stock_code, k.category_name
           FROM (SELECT DISTINCT stock_code, category_id FROM product_categories) pc
           LEFT JOIN categories k ON k.category_id = pc.category_id) cc ON cc.stock_code = p.stock_code
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM warehouse_customers
UNION ALL SELECT 'dim_products', count(*) FROM warehouse_products
UNION ALL SELECT 'dim_dates', count(*) FROM warehouse_dates
UNION ALL SELECT 'fact_transactions', count(*) FROM warehouse_facts
"""

REPEAT_PURCHASES_SQL = """
WITH days AS (SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS day FROM warehouse_facts WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(day) AS first_day FROM days GROUP BY customer_id),
gaps AS (SELECT f.customer_id, f.first_day, min(d.day - f.first_day) AS gap
         FROM firsts f LEFT JOIN days d ON d.customer_id = f.customer_id AND d.day > f.first_day GROUP BY ALL)
SELECT year(first_day) AS year, month(first_day) AS month, count(*) AS customers,
       count(*) FILTER (WHERE gap <= 30) / count(*) AS repeat_share_30,
       count(*) FILTER (WHERE gap <= 60) / count(*) AS repeat_share_60,
       count(*) FILTER (WHERE gap <= 90) / count(*) AS repeat_share_90
FROM gaps GROUP BY 1, 2 ORDER BY 1, 2
"""

HOT_KEYS_SQL = """
WITH keys AS (
  SELECT 'stock_code' AS key_type, p.stock_code AS key_value FROM warehouse_facts f JOIN warehouse_products p ON f.product_id = p.product_id
  UNION ALL
  SELECT 'customer_id', CAST(customer_id AS VARCHAR) FROM warehouse_facts WHERE customer_id IS NOT NULL),
counted AS (SELECT key_type, key_value, count(*) AS fact_rows FROM keys GROUP BY key_type, key_value),
ranked AS (SELECT *, row_number() OVER (PARTITION BY key_type ORDER BY fact_rows DESC, key_value) AS rank FROM counted)
SELECT key_type, key_value, fact_rows, fact_rows / (SELECT count(*) FROM warehouse_facts) AS line_share, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 20
"""
