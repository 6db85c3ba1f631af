"""Profiling of raw lines and checks of the stored warehouse.

Each check is one aggregation pass per table; nothing is collected to the
driver. Uniqueness checks group on the key (the unavoidable shuffle of a key
check); duplicate-row checks count groups with a two-level aggregation, so a
large group of repeats is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillroll.functions.calendar import parse_invoice_time
from tillroll.functions.money import TOTAL_TYPE
from tillroll.functions.text import null_if_token
from tillroll.operators.cleaning import with_null_tokens
from tillroll.schemas import RAW_FIELDS, TEXT_FIELDS


def _rows(*structs: Column) -> Column:
    return F.inline(F.array(*structs))


def profile_shape(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, SQL type, and the table's row count."""
    cols = [
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(_rows(*cols), "row_count")


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column; in text columns a missing-value marker counts as missing."""
    def missing(name: str) -> Column:
        c = F.col(name)
        return F.count_if(null_if_token(c).isNull() if name in TEXT_FIELDS else c.isNull())

    agg = df.agg(*[missing(c).alias(f"_{i}") for i, c in enumerate(df.columns)])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("null_count")) for i, c in enumerate(df.columns)]
    return agg.select(_rows(*pairs))


def duplicate_count(raw: DataFrame, columns: list[str] = RAW_FIELDS) -> DataFrame:
    """Lines that repeat an earlier line in the given columns (nulls equal, text exact)."""
    groups = with_null_tokens(raw).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def distinct_counts(raw: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-missing customers, stock codes and countries, exact text.

    Countries are counted exactly even if approximate: there are so few that an
    estimate wrong by one would be far off, and counting them costs little.
    """
    names = {"unique_customers": "customer_id", "unique_products": "stock_code", "unique_countries": "country"}
    if approximate:
        values = {a: null_if_token(F.col(c)) for a, c in names.items()}
        counts = {a: F.count_distinct(v) if a == "unique_countries" else F.approx_count_distinct(v, rsd) for a, v in values.items()}
        aggs = [n.cast("double").alias(a) for a, n in counts.items()]
    else:
        aggs = [F.count_distinct(null_if_token(F.col(c))).alias(a) for a, c in names.items()]
    return raw.agg(*aggs)


def date_range(raw: DataFrame, column: str = "invoice_date") -> DataFrame:
    """Earliest and latest invoice date, compared as text and as parsed times."""
    text = null_if_token(F.col(column))
    return raw.agg(
        F.min(text).alias("min_text"),
        F.max(text).alias("max_text"),
        F.min(parse_invoice_time(text)).alias("min_date"),
        F.max(parse_invoice_time(text)).alias("max_date"),
    )


def total_measures() -> list[Column]:
    """Measures of a set of facts that can be merged with those of other facts."""
    return [
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(F.col("total_amount") < 0).alias("negative_amounts"),
        F.sum("total_amount").cast(TOTAL_TYPE).alias("total_revenue"),
        F.min("invoice_date").alias("first_invoice"),
        F.max("invoice_date").alias("last_invoice"),
    ]


def merge_totals(totals: DataFrame) -> DataFrame:
    """The measures of all facts from those of disjoint sets of them, one row each."""
    return totals.agg(
        F.coalesce(F.sum("transaction_count"), F.lit(0)).alias("transaction_count"),
        F.coalesce(F.sum("negative_amounts"), F.lit(0)).alias("negative_amounts"),
        F.sum("total_revenue").cast(TOTAL_TYPE).alias("total_revenue"),
        F.min("first_invoice").alias("first_invoice"),
        F.max("last_invoice").alias("last_invoice"),
    )


def validate(facts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Six measures of a warehouse, one row; nothing is judged. One pass over facts."""
    return with_dimension_counts(facts.agg(*total_measures()), customers, products)


def with_dimension_counts(totals: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The measures of a warehouse from those of its facts; the dimensions are counted in scalar subqueries."""
    return totals.select(
        "transaction_count",
        customers.select(F.count(F.lit(1))).scalar().alias("customer_count"),
        products.select(F.count(F.lit(1))).scalar().alias("product_count"),
        "negative_amounts",
        "total_revenue",
        "first_invoice",
        "last_invoice",
    )


def _key_breaches(df: DataFrame, key: str) -> DataFrame:
    """Rows with a null key or a key that another row shares."""
    groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(F.lit(0))
    return groups.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("violations"))


def _rule(table: str, name: str, counts: DataFrame) -> DataFrame:
    return counts.select(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), "violations")


def _count_rules(table: str, df: DataFrame, breaches: dict[str, Column]) -> DataFrame:
    """All row-level rules of one table in a single pass, one row per rule."""
    agg = df.agg(*[F.count_if(b).cast("bigint").alias(f"_{i}") for i, b in enumerate(breaches.values())])
    rows = [
        F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), F.col(f"_{i}").alias("violations"))
        for i, name in enumerate(breaches)
    ]
    return agg.select(_rows(*rows))


def check_constraints(customers: DataFrame, products: DataFrame, dates: DataFrame, facts: DataFrame) -> DataFrame:
    """Breaches of the declared keys, not-null, length, positivity and amount rules.

    Each table is read once for its row-level rules and once per key check.
    """
    amount = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    fact_rules = {
        "not_null": F.col("invoice_no").isNull() | F.col("invoice_date").isNull() | F.col("quantity").isNull() | F.col("unit_price").isNull(),
        "quantity_positive": F.col("quantity") <= 0,
        "invoice_length": F.char_length("invoice_no") > 50,
        "amount_matches": ~F.col("total_amount").eqNullSafe(amount),
    }
    parts = [
        _rule("dim_customers", "pk_customer_id", _key_breaches(customers, "customer_id")),
        _count_rules("dim_customers", customers, {"country_length": F.char_length("country") > 50}),
        _rule("dim_products", "pk_product_id", _key_breaches(products, "product_id")),
        _rule("dim_products", "stock_code_unique", _key_breaches(products, "stock_code")),
        _count_rules("dim_products", products, {"stock_code_length": F.char_length("stock_code") > 50}),
        _rule("dim_dates", "pk_date_id", _key_breaches(dates, "date_id")),
        _rule("dim_dates", "full_date_unique", _key_breaches(dates, "full_date")),
        _count_rules("dim_dates", dates, {"name_length": (F.char_length("month_name") > 20) | (F.char_length("day_name") > 20)}),
        _rule("fact_transactions", "pk_transaction_id", _key_breaches(facts, "transaction_id")),
        _count_rules("fact_transactions", facts, fact_rules),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def find_orphans(facts: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Facts whose non-null key matches no dimension row, per key column."""
    def orphans(col: str, dim: DataFrame) -> DataFrame:
        held = facts.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        missing = held.join(dim.select(col), col, "left_anti")
        return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphans")).select(F.lit(col).alias("fk_column"), "orphans")

    return orphans("customer_id", customers).unionByName(orphans("product_id", products)).unionByName(orphans("date_id", dates))


# Fact columns that tell two loads of the same line apart only by key and load time.
FACT_CONTENT = ["invoice_no", "customer_id", "product_id", "date_id", "invoice_date", "quantity", "unit_price", "total_amount"]


def repeated_loads(facts: DataFrame) -> DataFrame:
    """Per invoice month: fact rows and rows that repeat another row's content."""
    keyed = facts.withColumns({"year": F.year("invoice_date"), "month": F.month("invoice_date")})
    groups = keyed.groupBy("year", "month", *FACT_CONTENT).agg(F.count(F.lit(1)).alias("_n"))
    agg = groups.groupBy("year", "month").agg(
        F.sum("_n").cast("bigint").alias("fact_rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )
    return agg.orderBy("year", "month")


def exploratory_profile(lines: DataFrame) -> DataFrame:
    """First look at an export read with inferred types, one (measure, value) row per measure.

    Expects the header names of an export (InvoiceNo ... Country). Counts are
    plain digits; the date range compares InvoiceDate as text, as read.
    """
    cols = lines.columns
    # Counts come from the groups of equal lines. Distinct values are counted apart: in one
    # aggregation with the smallest and largest text, they would take a sort of several copies of each line.
    groups = lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    counted = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("duplicate_rows"),
        *[F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("_n"))), F.lit(0)).alias(f"missing_{c}") for c in cols],
        F.min("InvoiceDate").alias("first_date"),
        F.max("InvoiceDate").alias("last_date"),
    )
    distinct = lines.agg(
        F.count_distinct("CustomerID").alias("unique_customers"),
        F.count_distinct("StockCode").alias("unique_products"),
        F.count_distinct("Country").alias("countries"),
    )
    measures = (
        [("rows", F.col("rows")), ("columns", F.lit(len(cols))), ("duplicate_rows", F.col("duplicate_rows"))]
        + [(f"missing_{c}", F.col(f"missing_{c}")) for c in cols]
        + [(m, F.col(m)) for m in ("unique_customers", "unique_products", "countries", "first_date", "last_date")]
    )
    pairs = [F.struct(F.lit(name).alias("measure"), value.cast("string").alias("value")) for name, value in measures]
    return counted.crossJoin(distinct).select(_rows(*pairs))
