"""Repairs of a stored warehouse that past loads left wrong."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, functions as F

from tillroll.functions.calendar import ntz_literal
from tillroll.functions.money import STORED_AMOUNT_TYPE

#: Facts that agree in these columns are copies, or equal lines of one sale.
SALE_COLUMNS = ["invoice_no", "customer_id", "product_id", "date_id", "invoice_date", "quantity", "unit_price", "total_amount"]


def drop_repeated_loads(facts: DataFrame) -> DataFrame:
    """Facts without the copies that a later day's load added again.

    Equal facts of the earliest load day are separate lines of a sale and all
    stay; so do facts without a load time. Only sales loaded on several days
    take part in the join, so facts move for actual repeats alone where those
    are few.
    """
    sale = F.struct(*SALE_COLUMNS)  # nulls inside structs compare equal
    loads = facts.where("created_at IS NOT NULL").groupBy(sale.alias("sale")).agg(F.to_date(F.min("created_at")).alias("first_day"), F.to_date(F.max("created_at")).alias("last_day"))
    repeated = loads.where("last_day > first_day").select("sale", "first_day")
    return facts.join(repeated, (sale == F.col("sale")) & (F.to_date("created_at") > F.col("first_day")), "left_anti")


def rebuild_customers(customers: DataFrame, facts: DataFrame, load_ts: datetime) -> DataFrame:
    """Stored customers with purchase dates, orders and lifetime value taken from all facts.

    Country and created_at stay as stored; a customer without facts has null
    dates, no orders and a value of 0.
    """
    figures = (
        facts.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.to_date(F.min("invoice_date")).alias("first_purchase_date"),
            F.to_date(F.max("invoice_date")).alias("last_purchase_date"),
            F.count_distinct("invoice_no").alias("orders"),
            F.sum("total_amount").alias("value"),
        )
    )
    return customers.select("customer_id", "country", "created_at").join(figures, "customer_id", "left").select(
        "customer_id",
        "country",
        "first_purchase_date",
        "last_purchase_date",
        F.coalesce("orders", F.lit(0)).cast("int").alias("total_orders"),
        F.coalesce("value", F.lit(0)).cast(STORED_AMOUNT_TYPE).alias("lifetime_value"),
        "created_at",
        ntz_literal(load_ts).alias("updated_at"),
    )
