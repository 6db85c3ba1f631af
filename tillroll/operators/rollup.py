"""The monthly rollup in parts that add up.

A part holds what one set of facts adds to each month. Sums add up by
themselves. Distinct customers and orders do not, so a part keeps who they are:
customers as bitmaps over their ids, orders by their number. Merging the parts
of all loads gives the same rollup as one pass over all facts, and a load only
has to read its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillroll.functions.money import TOTAL_TYPE, unrounded_ratio

MONTH = ["year", "month", "month_name"]
PARTS_DDL = (
    "year int, month int, month_name string, total_items bigint, total_revenue decimal(22,2), total_quantity bigint, "
    "bucket bigint, customers binary, invoice_no string"
)


def monthly_parts(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """What these facts add to each month: one row with sums, one per order, one per 32,768 customer ids in use."""
    lines = facts.join(dates.select("date_id", *MONTH), "date_id")
    sums = lines.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("total_items"),
        F.sum("total_amount").cast(TOTAL_TYPE).alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )
    known = lines.where("customer_id IS NOT NULL")
    customers = known.groupBy(*MONTH, F.bitmap_bucket_number("customer_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("customers")
    )
    orders = lines.select(*MONTH, "invoice_no").where("invoice_no IS NOT NULL").distinct()
    together = sums.unionByName(customers, allowMissingColumns=True).unionByName(orders, allowMissingColumns=True)
    return together.select(*[field.split()[0] for field in PARTS_DDL.split(", ")])


def merge_monthly_parts(parts: DataFrame) -> DataFrame:
    """The monthly rollup of all facts that the parts stand for."""
    sums = parts.where("total_items IS NOT NULL").groupBy(*MONTH).agg(
        F.sum("total_items").alias("total_items"),
        F.sum("total_revenue").cast(TOTAL_TYPE).alias("total_revenue"),
        F.sum("total_quantity").alias("total_quantity"),
    )
    buckets = parts.where("customers IS NOT NULL").groupBy(*MONTH, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("customers")).alias("n"))
    customers = buckets.groupBy(*MONTH).agg(F.sum("n").alias("unique_customers"))
    # Distinct first: a month's orders are then counted in partial sums, not in one task.
    orders = parts.where("invoice_no IS NOT NULL").select(*MONTH, "invoice_no").distinct().groupBy(*MONTH).agg(F.count(F.lit(1)).alias("total_orders"))
    rows = sums.unionByName(customers, allowMissingColumns=True).unionByName(orders, allowMissingColumns=True)
    measures = ["unique_customers", "total_orders", "total_items", "total_revenue", "total_quantity"]
    # One row per month and measure is left, so the first value is the only one.
    merged = rows.groupBy(*MONTH).agg(*[F.max(m).alias(m) for m in measures])
    return merged.select(
        *MONTH,
        *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in measures[:3]],
        "total_revenue",
        unrounded_ratio(F.col("total_revenue"), F.col("total_items")).alias("avg_transaction_value"),
        "total_quantity",
    )
