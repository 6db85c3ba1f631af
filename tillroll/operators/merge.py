"""Merging a batch into stored dimensions, and turning clean lines into facts.

Stored tables are plain Parquet, which has no MERGE; each merge is a join that
produces the whole new table, written elsewhere and swapped in by the
warehouse. Stored ids are never renumbered; new rows are numbered after the
stored maximum.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, functions as F

from tillroll.functions.calendar import ntz_literal
from tillroll.functions.money import stored_amount, stored_price
from tillroll.operators.dimensions import product_figures, sale_dates, with_date_attributes
from tillroll.operators.sequence import key_bounds, number_by_key, number_by_order
from tillroll.schemas import CUSTOMER_COLUMNS, DATE_COLUMNS, FACT_COLUMNS
from tillroll.session import reliable_checkpoint


def _ts(value: datetime):
    return ntz_literal(value)


def max_id(df: DataFrame, column: str) -> int:
    """Largest stored id, 0 for an empty table (one scalar)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value or 0)


def new_dates(stored_dates: DataFrame, clean_lines: DataFrame) -> DataFrame:
    """Sale dates the stored table lacks, numbered after its largest date_id by first line."""
    missing = reliable_checkpoint(sale_dates(clean_lines)).join(stored_dates.select("full_date"), "full_date", "left_anti")
    numbered = number_by_key(missing, "first_line", "date_id", max_id(stored_dates, "date_id"))
    return with_date_attributes(numbered).select(*DATE_COLUMNS)


def merge_dates(stored_dates: DataFrame, clean_lines: DataFrame, load_ts: datetime) -> DataFrame:
    """Stored dates unchanged, plus each missing sale date once."""
    added = new_dates(stored_dates, clean_lines).withColumn("created_at", _ts(load_ts))
    return stored_dates.select(*DATE_COLUMNS, "created_at").unionByName(added)


def merge_customers(stored: DataFrame, batch: DataFrame, load_ts: datetime) -> DataFrame:
    """Insert new customers; for returning ones replace last purchase, orders and value.

    Country, first purchase and created_at stay as stored, a stored null
    country included, so columns are chosen by a matched flag, not coalesce.
    """
    s = stored.select(*CUSTOMER_COLUMNS, "created_at", "updated_at", F.lit(True).alias("_in_s")).alias("s")
    b = batch.select(*CUSTOMER_COLUMNS, F.lit(True).alias("_in_b")).alias("b")
    j = s.join(b, F.col("s.customer_id") == F.col("b.customer_id"), "full_outer")
    in_s = F.coalesce(F.col("s._in_s"), F.lit(False))
    in_b = F.coalesce(F.col("b._in_b"), F.lit(False))

    def pick(col: str, prefer_batch: bool):
        first, second = ("b", "s") if prefer_batch else ("s", "b")
        flag = in_b if prefer_batch else in_s
        return F.when(flag, F.col(f"{first}.{col}")).otherwise(F.col(f"{second}.{col}")).alias(col)

    return j.select(
        F.coalesce(F.col("s.customer_id"), F.col("b.customer_id")).alias("customer_id"),
        pick("country", prefer_batch=False),
        pick("first_purchase_date", prefer_batch=False),
        pick("last_purchase_date", prefer_batch=True),
        pick("total_orders", prefer_batch=True),
        pick("lifetime_value", prefer_batch=True),
        F.when(in_s, F.col("s.created_at")).otherwise(_ts(load_ts)).alias("created_at"),
        F.when(in_b, _ts(load_ts)).otherwise(F.col("s.updated_at")).alias("updated_at"),
    )


def new_product_keys(stored_products: DataFrame, codes: DataFrame) -> DataFrame:
    """Codes the stored table lacks (exact match), numbered after its largest product_id
    in ascending binary order of stock_code."""
    missing = codes.select("stock_code").distinct().join(stored_products.select("stock_code"), "stock_code", "left_anti")
    numbered = number_by_order(missing, ["stock_code"], "product_id", max_id(stored_products, "product_id"))
    return numbered.select("stock_code", "product_id")


def merge_products(stored: DataFrame, clean_lines: DataFrame, load_ts: datetime) -> DataFrame:
    """Replace description and price of known codes; add new codes with fresh ids."""
    batch = reliable_checkpoint(product_figures(clean_lines))
    b = batch.select("stock_code", F.col("description").alias("_desc"), F.col("unit_price").alias("_price"), F.lit(True).alias("_in_b"))
    known = stored.select("product_id", "stock_code", "description", "unit_price", "created_at").join(b, "stock_code", "left")
    in_b = F.coalesce(F.col("_in_b"), F.lit(False))
    updated = known.select(
        "product_id",
        "stock_code",
        F.when(in_b, F.col("_desc")).otherwise(F.col("description")).alias("description"),
        F.when(in_b, F.col("_price")).otherwise(F.col("unit_price")).alias("unit_price"),
        "created_at",
    )
    keys = new_product_keys(stored, batch)
    added = keys.join(batch, "stock_code").select(
        "product_id", "stock_code", "description", "unit_price", _ts(load_ts).alias("created_at")
    )
    return updated.unionByName(added)


def resolve_facts(clean_lines: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame, start_id: int) -> DataFrame:
    """One fact per clean line whose customer, stock code and date all resolve.

    The date dimension has one row per calendar day, a size bounded by the
    calendar, so it is broadcast. So are the customers that the dimension lacks:
    none once the batch is merged, and each once otherwise, so lines need not
    move to meet their customers. Products are left to Spark's size-checked join
    choice; the hot stock code is split by adaptive skew handling if the product
    side is not broadcast.
    """
    lines = clean_lines.select(
        "line_id",
        "invoice_no",
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "stock_code",
        "invoice_date",
        F.to_date("invoice_date").alias("_day"),
        "quantity",
        stored_price(F.col("unit_price")).alias("unit_price"),
        stored_amount(F.col("quantity"), F.col("unit_price")).alias("total_amount"),
    )
    unknown = lines.select("customer_id").distinct().join(customers.select("customer_id"), "customer_id", "left_anti")
    lines = lines.where("customer_id IS NOT NULL").join(F.broadcast(unknown), "customer_id", "left_anti")
    lines = lines.join(products.select("stock_code", "product_id"), "stock_code")
    lines = lines.join(F.broadcast(dates.select(F.col("full_date").alias("_day"), "date_id")), "_day")
    bounds = key_bounds(clean_lines, "line_id")
    numbered = number_by_key(lines, "line_id", "transaction_id", start_id, bounds)
    return numbered.select(*FACT_COLUMNS)


def append_facts(stored_facts: DataFrame, new_facts: DataFrame, load_ts: datetime) -> DataFrame:
    """Stored facts unchanged plus every new fact, with no duplicate check."""
    added = new_facts.select(*FACT_COLUMNS, _ts(load_ts).alias("created_at"))
    return stored_facts.select(*FACT_COLUMNS, "created_at").unionByName(added)
