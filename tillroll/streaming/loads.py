"""Loading export files as a stream, one file per batch.

Each landed file arrives as one micro-batch (maxFilesPerTrigger = 1, in landing
order). foreachBatch loads the export it belongs to like a batch load with
batch_id = the export's file name: clean all landed parts of that export, merge
the dimensions, replace the batch's facts. So an export may come in any number
of part files. The stream's checkpoint records which files are done, so a restart
resumes after the last completed file; a file whose batch was interrupted is
delivered again, and since every step of a batch load replaces rather than
adds, re-running it leaves the same tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import TOTAL_TYPE
from tillroll.plans.loading import load_batch
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import RAW_LINES_SCHEMA
from tillroll.sources.tables import Star


def export_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Landed export files (Parquet, raw line schema) as a stream, oldest first."""
    return spark.readStream.schema(RAW_LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def landed_export(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """All landed lines of one export, however many part files hold them."""
    return spark.read.schema(RAW_LINES_SCHEMA).parquet(landing_dir).filter(F.col("file_name") == name)


def _files_in(batch: DataFrame) -> list[str]:
    # A micro-batch holds at most files_per_batch export files: a short list.
    return [r[0] for r in batch.select("file_name").distinct().orderBy("file_name").collect()]


def start_stream_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_root: str,
    seed: Star,
    checkpoint_dir: str,
    load_ts: datetime | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading landed files into the warehouse; each file is one batch."""
    warehouse = Warehouse(spark, warehouse_root, seed)
    log_path = f"{warehouse_root.rstrip('/')}/file_log"

    def load(batch: DataFrame, epoch: int) -> None:
        for name in _files_in(batch):
            lines = landed_export(spark, landing_dir, name)
            counters = load_batch(lines, warehouse, load_ts, batch_id=name)
            row = (name, counters["rows_extracted"], counters["rows_after_cleaning"], counters["transactions_loaded"])
            entry = spark.createDataFrame([row], "file_name string, lines_read bigint, clean_lines bigint, facts_appended bigint")
            entry.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(log_path)

    writer = export_stream(spark, landing_dir).writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_load_report(spark: SparkSession, warehouse_root: str, seed: Star) -> DataFrame:
    """Per loaded file: lines read, clean lines, facts appended and the revenue of its facts."""
    warehouse = Warehouse(spark, warehouse_root, seed)
    log = spark.read.parquet(f"{warehouse_root.rstrip('/')}/file_log")
    revenue = (
        warehouse.facts()
        .filter(F.col("batch_id").isNotNull())
        .groupBy(F.col("batch_id").alias("file_name"))
        .agg(F.sum("total_amount").cast(TOTAL_TYPE).alias("total_revenue"))
    )
    return log.join(revenue, "file_name", "left").select("file_name", "lines_read", "clean_lines", "facts_appended", "total_revenue")
