"""Loading raw lines into the warehouse.

A load cleans the batch once and checkpoints it to the shared folder (bad
input fails here, before anything is written), merges the three dimensions,
resolves and writes the facts, refreshes the months they touch and validates.
Each stage raises on failure, so later stages write nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tillroll.functions.calendar import ntz_literal
from tillroll.functions.money import stored_amount
from tillroll.operators.cleaning import clean
from tillroll.operators.dimensions import build_customers
from tillroll.operators.merge import (
    append_facts,
    max_id,
    merge_customers,
    merge_dates,
    merge_products,
    resolve_facts,
)
from tillroll.operators.quality import merge_totals, total_measures, with_dimension_counts
from tillroll.plans.warehouse import Warehouse
from tillroll.session import checkpoint_lines, load_time
from tillroll.sources.tables import Star

COUNTER_SCHEMA = T.StructType(
    [
        T.StructField(name, T.LongType())
        for name in (
            "rows_extracted",
            "rows_after_cleaning",
            "dates_loaded",
            "customers_loaded",
            "products_loaded",
            "transactions_loaded",
        )
    ]
)


@dataclass
class PlannedLoad:
    """What a load would write, as lazy DataFrames."""

    clean_lines: DataFrame
    customers: DataFrame
    products: DataFrame
    dates: DataFrame
    new_facts: DataFrame


def plan_load(clean_lines: DataFrame, star: Star, load_ts: datetime, fact_start: int | None = None) -> PlannedLoad:
    """Merged dimensions and new facts of one batch, without writing anything."""
    customers = merge_customers(star.customers, build_customers(clean_lines), load_ts)
    products = merge_products(star.products, clean_lines, load_ts)
    dates = merge_dates(star.dates, clean_lines, load_ts)
    start = max_id(star.facts, "transaction_id") if fact_start is None else fact_start
    new_facts = resolve_facts(clean_lines, customers, products, dates, start)
    return PlannedLoad(clean_lines, customers, products, dates, new_facts)


def planned_star(raw: DataFrame, star: Star, load_ts: datetime) -> Star:
    """The warehouse a load of raw would leave; the clean lines are checkpointed once."""
    planned = plan_load(checkpoint_lines(clean(raw)), star, load_ts)
    return Star(
        customers=planned.customers,
        products=planned.products,
        dates=planned.dates,
        facts=append_facts(star.facts, planned.new_facts, load_ts),
        product_categories=star.product_categories,
        categories=star.categories,
    )


def planned_measures(raw: DataFrame, star: Star) -> DataFrame:
    """The validation of the warehouse that a load of raw would leave, without planning its tables.

    Every clean line becomes one fact, since the merged dimensions hold its keys.
    """
    sold = clean(raw).select("customer_id", "stock_code", "invoice_date", stored_amount(F.col("quantity"), F.col("unit_price")).alias("total_amount"))
    lines = checkpoint_lines(sold.where("stock_code IS NOT NULL AND invoice_date IS NOT NULL"))
    totals = merge_totals(star.facts.agg(*total_measures()).unionByName(lines.agg(*total_measures())))
    customers = star.customers.select("customer_id").union(lines.select(F.col("customer_id").cast("bigint"))).distinct()
    products = star.products.select("stock_code").union(lines.select("stock_code")).distinct()
    return with_dimension_counts(totals, customers, products)


def load_batch(raw: DataFrame, warehouse: Warehouse, load_ts: datetime | None = None, batch_id: str | None = None) -> dict[str, int]:
    """Load one batch of raw lines into the warehouse; returns the run counters.

    With a batch_id, a repeated load replaces that batch's facts instead of
    adding them again, and its transaction ids are numbered after the largest
    id of the other batches, so a retry gives the same table.
    """
    ts = load_time(load_ts)
    # Clean once; the checkpoint validates every line before any write.
    lines = checkpoint_lines(clean(raw))
    batch = lines.agg(
        F.count(F.lit(1)).alias("rows_after_cleaning"),
        F.count_distinct(F.to_date("invoice_date")).alias("dates_loaded"),
        F.count_distinct("customer_id").alias("customers_loaded"),
        F.count_distinct("stock_code").alias("products_loaded"),
    ).first()
    counters = {"rows_extracted": raw.count(), **{k: int(v) for k, v in batch.asDict().items()}}

    # Dimensions: write each merged table as a new version and read it back;
    # the versions are logged together with the facts.
    star = warehouse.star()
    batch_customers = build_customers(lines)
    customers = warehouse.replace("dim_customers", merge_customers(star.customers, batch_customers, ts), staged=True)
    products = warehouse.replace("dim_products", merge_products(star.products, lines, ts), staged=True)
    dates = warehouse.replace("dim_dates", merge_dates(star.dates, lines, ts), staged=True)

    # Facts: numbered after the largest id outside this batch.
    start = warehouse.next_transaction_start(batch_id)
    new_facts = resolve_facts(lines, customers, products, dates, start)
    stamped = new_facts.withColumn("created_at", ntz_literal(ts))
    counters["transactions_loaded"] = warehouse.write_facts(stamped, batch_id)

    warehouse.refresh_monthly()
    warehouse.validate().collect()
    return counters


def counters_frame(spark: SparkSession, counters: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([tuple(counters[f.name] for f in COUNTER_SCHEMA.fields)], COUNTER_SCHEMA)


def export_files(raw: DataFrame) -> list[str]:
    """Export file names in ascending order (one per monthly file, a short list)."""
    return [r[0] for r in raw.select("file_name").distinct().orderBy("file_name").collect()]


def load_files_as_batches(raw: DataFrame, warehouse: Warehouse, load_ts: datetime | None = None, rerun_first: bool = True) -> DataFrame:
    """Load each export file as its own batch (batch_id = file name), in order,
    then load the first file again as a restart would; returns facts per batch."""
    files = export_files(raw)
    order = files + files[:1] if rerun_first else files
    for name in order:
        load_batch(raw.filter(F.col("file_name") == name), warehouse, load_ts, batch_id=name)
    return batch_totals(warehouse.facts())


def batch_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue"),
    )
