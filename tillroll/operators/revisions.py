"""What later exports and cancellations change about sales already reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillroll.functions.calendar import parse_invoice_time
from tillroll.functions.money import TOTAL_TYPE, stored_amount, unrounded_ratio
from tillroll.functions.text import null_if_token
from tillroll.operators.dimensions import product_figures


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast(TOTAL_TYPE)


def cancellation_rates(cancelled: DataFrame, clean_lines: DataFrame) -> DataFrame:
    """Cancelled lines and their value per month and customer, against the sales they can have cancelled.

    Lines do not name the sale they cancel, so all clean lines of the same
    customer and stock code up to the cancelled line's time count, each once per
    result row. Those are all sales before the month, plus those of the month up
    to its last cancelled line. Cancelled and sold lines are thus never paired:
    both are reduced to one row per customer, code and month, and the running
    total spans one row per month.
    """
    product = ["customer_id", "stock_code"]
    months = [*product, "year", "month"]
    dated = cancelled.select(
        *product, "invoice_date", F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"), (-_money(stored_amount(F.col("quantity"), F.col("unit_price")))).alias("value")
    )
    sales = clean_lines.where("stock_code IS NOT NULL").select(*months, "invoice_date", stored_amount(F.col("quantity"), F.col("unit_price")).alias("amount"))

    first_sold = sales.groupBy(*product).agg(F.min("invoice_date").alias("first_sold"))
    matched = F.coalesce(F.col("first_sold") <= F.col("invoice_date"), F.lit(False))
    result = (
        dated.join(first_sold, product, "left")
        .groupBy("year", "month", "customer_id")
        .agg(
            F.count(F.lit(1)).alias("cancelled_lines"),
            _money(F.sum("value")).alias("cancelled_value"),
            F.count_if(matched).alias("matched_lines"),
            _money(F.sum(F.when(matched, F.col("value")))).alias("matched_value"),
        )
    )

    last = dated.where("stock_code IS NOT NULL").groupBy(*months).agg(F.max("invoice_date").alias("last_cancelled"))
    sold = (
        sales.join(last, months, "left")
        .groupBy(*months)
        .agg(F.sum("amount").alias("in_month"), F.sum(F.when(F.col("invoice_date") <= F.col("last_cancelled"), F.col("amount"))).alias("until_last"))
    )
    earlier = Window.partitionBy(*product).orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
    reached = (
        sold.join(last, months, "full")
        .withColumn("before", F.sum("in_month").over(earlier))
        .where("last_cancelled IS NOT NULL")
        .groupBy("year", "month", "customer_id")
        .agg(F.sum(_money(F.col("before")) + _money(F.col("until_last"))).alias("sales"))
    )
    joined = result.join(reached, ["year", "month", "customer_id"], "left").withColumn("sales_value", _money(F.col("sales")))
    return joined.select(
        "year",
        "month",
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "cancelled_lines",
        "cancelled_value",
        "matched_lines",
        "matched_value",
        "sales_value",
        unrounded_ratio(F.col("matched_value"), F.col("sales_value")).alias("cancellation_rate"),
    )


def _file_month() -> Column:
    """First day of the month in a file name such as exports/invoices_2023_05.csv."""
    return F.to_date(F.concat(F.regexp_extract("file_name", r"(\d{4}_\d{2})\.csv$", 1), F.lit("_01")), "yyyy_MM_dd")


def late_lines(raw: DataFrame, clean_by_file: DataFrame) -> DataFrame:
    """Per export file: its lines, those of earlier months, and what of them revises closed months.

    clean_by_file holds the lines of each file cleaned on its own, with file_name.
    """
    is_late = F.trunc("invoice_date", "month") < _file_month()
    times = raw.select("file_name", parse_invoice_time(null_if_token(F.col("invoice_date"))).alias("invoice_date"))
    files = times.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines_read"), F.count_if(is_late).alias("late_lines"))
    # One row per file and month first: the distinct months need no second pass over lines.
    by_month = (
        clean_by_file.where(is_late)
        .groupBy("file_name", "year", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(stored_amount(F.col("quantity"), F.col("unit_price"))).alias("revenue"))
    )
    revised = by_month.groupBy("file_name").agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("months"))
    return files.join(revised, "file_name", "left").select(
        "file_name",
        "lines_read",
        "late_lines",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("late_clean_lines"),
        _money(F.col("revenue")).alias("late_revenue"),
        F.coalesce("months", F.lit(0)).cast("bigint").alias("revised_months"),
    )


def price_changes(products: DataFrame, clean_by_file: DataFrame) -> DataFrame:
    """Stock codes whose stored price changes when the export files are loaded in order of their names.

    Each file replaces the price of the codes it sells. Of a code stored more
    than once, the price of the smallest product_id counts.
    """
    stored = products.where("stock_code IS NOT NULL").groupBy("stock_code").agg(F.min_by("unit_price", "product_id").alias("new_price"))
    loaded = product_figures(clean_by_file.where("stock_code IS NOT NULL"), ("file_name",)).select("stock_code", F.col("unit_price").alias("new_price"), "file_name")
    versions = loaded.unionByName(stored, allowMissingColumns=True)
    # One row per file and code: a code's window is as long as the list of files.
    before = F.lag("new_price").over(Window.partitionBy("stock_code").orderBy(F.col("file_name").asc_nulls_first()))
    return versions.withColumn("old_price", before).where("file_name IS NOT NULL AND old_price <> new_price").select("file_name", "stock_code", "old_price", "new_price")
