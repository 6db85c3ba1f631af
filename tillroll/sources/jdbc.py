"""Relational databases over JDBC: batched writes and partitioned reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000, mode: str = "append", properties: dict | None = None) -> None:
    """Insert rows in batches of batch_size statements per round trip, from every partition in parallel."""
    writer = df.write.mode(mode).option("batchsize", batch_size)
    writer.jdbc(url, table, properties=properties or {})


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read a table; with a numeric partition column the read is split into parallel range queries."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=partitions,
        properties=properties or {},
    )
