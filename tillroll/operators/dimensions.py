"""Dimension tables of one batch of clean lines.

"First" always means file order (smallest line_id among lines with a value),
not the earliest date. min_by keeps that deterministic after a shuffle, and it
is a partial aggregate, so a frequent customer or product is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillroll.functions.calendar import date_attributes
from tillroll.functions.money import STORED_AMOUNT_TYPE, STORED_PRICE_TYPE, exact_price, round_cents, rounded_ratio
from tillroll.operators.sequence import number_by_key, number_by_order
from tillroll.schemas import DATE_COLUMNS


def first_in_file_order(value: str, order: str = "line_id") -> Column:
    """Value of the earliest line (by order) on which it is not null."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def sale_dates(clean_lines: DataFrame) -> DataFrame:
    """Distinct sale dates with the first clean line of each."""
    return clean_lines.groupBy(F.to_date("invoice_date").alias("full_date")).agg(F.min("line_id").alias("first_line"))


def with_date_attributes(dates: DataFrame) -> DataFrame:
    return dates.withColumns(date_attributes(F.col("full_date")))


def build_dates(clean_lines: DataFrame) -> DataFrame:
    """One row per sale date; date_id follows each date's first clean line."""
    numbered = number_by_key(sale_dates(clean_lines), "first_line", "date_id")
    return with_date_attributes(numbered).select(*DATE_COLUMNS)


def build_customers(clean_lines: DataFrame) -> DataFrame:
    """First country, first and last purchase, orders and lifetime value per customer."""
    agg = clean_lines.groupBy("customer_id").agg(
        first_in_file_order("country").alias("country"),
        F.to_date(F.min("invoice_date")).alias("first_purchase_date"),
        F.to_date(F.max("invoice_date")).alias("last_purchase_date"),
        F.count_distinct("invoice_no").cast("int").alias("total_orders"),
        round_cents(F.sum("total_amount"), STORED_AMOUNT_TYPE).alias("lifetime_value"),
    )
    return agg.withColumn("customer_id", F.col("customer_id").cast("bigint"))


def product_figures(clean_lines: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Per stock code (and the columns in `within`): first description and the unweighted mean price."""
    agg = clean_lines.groupBy(*within, "stock_code").agg(
        first_in_file_order("description").alias("description"),
        F.sum(exact_price(F.col("unit_price"))).alias("_price_sum"),
        F.count(F.lit(1)).alias("_lines"),
    )
    price = rounded_ratio(F.col("_price_sum"), F.col("_lines"), result_type=STORED_PRICE_TYPE)
    return agg.select(*within, "stock_code", "description", price.alias("unit_price"))


def build_products(clean_lines: DataFrame) -> DataFrame:
    """One row per stock code; product_id ranks codes in binary order, as on a first load."""
    numbered = number_by_order(product_figures(clean_lines), ["stock_code"], "product_id")
    return numbered.select("product_id", "stock_code", "description", "unit_price")
