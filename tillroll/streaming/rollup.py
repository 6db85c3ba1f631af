"""A monthly sales rollup kept up to date as export files stream in.

Distinct counts cannot be kept by a streaming aggregation, and late invoices
revise months already reported. Each file's clean lines are therefore stored,
partitioned by invoice month and file, and after each file only the months it
touches are recomputed from the stored lines (partition pruning reads only
those months) and written over their rollup partitions. Both writes replace
partitions, so a file delivered again after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.calendar import month_name
from tillroll.functions.money import TOTAL_TYPE, stored_amount, unrounded_ratio
from tillroll.operators.cleaning import clean
from tillroll.session import checkpoint_lines
from tillroll.streaming.loads import _files_in, export_stream, landed_export


def _replace_partitions(df: DataFrame, path: str, *keys: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def month_rollup(lines: DataFrame) -> DataFrame:
    """Monthly figures of stored clean lines."""
    agg = lines.groupBy("year", "month").agg(
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("invoice_no").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items"),
        F.sum("amount").cast(TOTAL_TYPE).alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )
    return agg.select(
        "year",
        "month",
        month_name(F.make_date("year", "month", F.lit(1))).alias("month_name"),
        "unique_customers",
        "total_orders",
        "total_items",
        "total_revenue",
        unrounded_ratio(F.col("total_revenue"), F.col("total_items")).alias("avg_transaction_value"),
        "total_quantity",
    )


def start_stream_rollup(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping the rollup under root/rollup; clean lines go to root/clean_lines."""
    lines_path = f"{root.rstrip('/')}/clean_lines"
    rollup_path = f"{root.rstrip('/')}/rollup"

    def update(batch: DataFrame, epoch: int) -> None:
        for name in _files_in(batch):
            sold = clean(landed_export(spark, landing_dir, name)).select(
                F.lit(name).alias("file_name"),
                "year",
                "month",
                "customer_id",
                "invoice_no",
                "quantity",
                stored_amount(F.col("quantity"), F.col("unit_price")).alias("amount"),
            )
            cleaned = checkpoint_lines(sold)
            touched = [(r[0], r[1]) for r in cleaned.select("year", "month").distinct().collect()]
            if not touched:
                continue
            _replace_partitions(cleaned, lines_path, "year", "month", "file_name")
            in_touched = None
            for y, m in touched:
                cond = (F.col("year") == y) & (F.col("month") == m)
                in_touched = cond if in_touched is None else in_touched | cond
            stored = spark.read.parquet(lines_path).filter(in_touched)
            _replace_partitions(month_rollup(stored), rollup_path, "year", "month")

    writer = export_stream(spark, landing_dir).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_rollup(spark: SparkSession, root: str) -> DataFrame:
    rollup = spark.read.parquet(f"{root.rstrip('/')}/rollup")
    return rollup.select(
        "year",
        "month",
        "month_name",
        "unique_customers",
        "total_orders",
        "total_items",
        "total_revenue",
        "avg_transaction_value",
        "total_quantity",
    )
