"""Access to a folder of Parquet tables, one `<name>.parquet` per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# The stored warehouse tables, by the name each has in the star schema.
STORED_NAMES = {
    "dim_customers": "warehouse_customers",
    "dim_products": "warehouse_products",
    "dim_dates": "warehouse_dates",
    "fact_transactions": "warehouse_facts",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export lines as stored: line_id, file_name and the eight raw fields."""
    return read_table(spark, tables_dir, "invoice_lines")


@dataclass(frozen=True)
class Star:
    """The four warehouse tables, plus the category inputs when they exist."""

    customers: DataFrame
    products: DataFrame
    dates: DataFrame
    facts: DataFrame
    product_categories: DataFrame | None = None
    categories: DataFrame | None = None


def read_star(spark: SparkSession, tables_dir: str) -> Star:
    """The stored warehouse in a folder of tables."""
    return Star(
        customers=read_table(spark, tables_dir, STORED_NAMES["dim_customers"]),
        products=read_table(spark, tables_dir, STORED_NAMES["dim_products"]),
        dates=read_table(spark, tables_dir, STORED_NAMES["dim_dates"]),
        facts=read_table(spark, tables_dir, STORED_NAMES["fact_transactions"]),
        product_categories=read_table(spark, tables_dir, "product_categories"),
        categories=read_table(spark, tables_dir, "categories"),
    )
