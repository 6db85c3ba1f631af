"""Sales reports over the star schema.

Sorts put nulls last when ascending and first when descending, as relational
databases do by default, so "earlier" and "top" mean the same as in SQL.

Facts are the only large input. Where a report's measures are additive (line
counts, sums), facts are first aggregated on the join key, map-side, and only
the much smaller result is joined to dimensions; a hot product or customer is
thus reduced before any shuffle. Small dimensions are left to Spark's
size-checked broadcast (adaptive execution re-plans with runtime sizes), and
skewed sort-merge joins are split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillroll.functions.calendar import ntz_literal
from tillroll.functions.money import TOTAL_TYPE, rounded_ratio, unrounded_ratio
from tillroll.schemas import DEFAULT_SEGMENT, SEGMENT_BOUNDS, WEEKDAY_NAMES


def _sum_money(c: str) -> Column:
    return F.sum(c).cast(TOTAL_TYPE)


def growth_pct(current: Column, previous: Column) -> Column:
    """(current - previous) / previous x 100, rounded half away from zero; null if previous is null or 0."""
    pct = rounded_ratio((current - previous) * 100, F.abs(previous), result_type="decimal(38,2)")
    signed = F.when(previous < 0, -pct).otherwise(pct)
    return F.when(previous != 0, signed).cast("double")


def monthly_metrics(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly rollup: customers, orders, lines, revenue, mean line value, units."""
    joined = facts.join(dates.select("date_id", "year", "month", "month_name"), "date_id")
    agg = joined.groupBy("year", "month", "month_name").agg(
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("invoice_no").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items"),
        _sum_money("total_amount").alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )
    return agg.select(
        "year",
        "month",
        "month_name",
        "unique_customers",
        "total_orders",
        "total_items",
        "total_revenue",
        unrounded_ratio(F.col("total_revenue"), F.col("total_items")).alias("avg_transaction_value"),
        "total_quantity",
    )


def _by_month(monthly: DataFrame) -> DataFrame:
    """One row per year and month; a month stored under several names is summed."""
    return monthly.groupBy("year", "month").agg(F.min("month_name").alias("month_name"), _sum_money("total_revenue").alias("total_revenue"))


def revenue_yoy(monthly: DataFrame) -> DataFrame:
    """Revenue against the same month of the latest earlier year that has it."""
    prev = F.lag("total_revenue").over(Window.partitionBy("month").orderBy(F.col("year").asc_nulls_last()))
    out = _by_month(monthly).select("year", "month", "month_name", "total_revenue", prev.alias("prev_year_revenue"))
    return out.withColumn("yoy_growth_pct", growth_pct(F.col("total_revenue"), F.col("prev_year_revenue")))


def revenue_mom(monthly: DataFrame) -> DataFrame:
    """Revenue against the latest earlier month present.

    The window has no partition key, but it runs over the monthly rollup,
    whose size is bounded by the number of months, never over facts.
    """
    order = [F.col(c).asc_nulls_last() for c in ("year", "month")]
    prev = F.lag("total_revenue").over(Window.orderBy(*order))
    out = _by_month(monthly).select("year", "month", "total_revenue", prev.alias("prev_month_revenue"))
    return out.withColumn("mom_growth_pct", growth_pct(F.col("total_revenue"), F.col("prev_month_revenue")))


def revenue_qoq(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Quarterly revenue against the latest earlier quarter present."""
    by_date = facts.groupBy("date_id").agg(F.sum("total_amount").alias("_rev"))
    joined = by_date.join(dates.select("date_id", "year", "quarter"), "date_id")
    quarterly = joined.groupBy("year", "quarter").agg(_sum_money("_rev").alias("total_revenue"))
    prev = F.lag("total_revenue").over(Window.orderBy(F.col("year").asc_nulls_last(), F.col("quarter").asc_nulls_last()))
    out = quarterly.select("year", "quarter", "total_revenue", prev.alias("prev_quarter_revenue"))
    return out.withColumn("qoq_growth_pct", growth_pct(F.col("total_revenue"), F.col("prev_quarter_revenue")))


def product_categories_of(products: DataFrame, product_categories: DataFrame, categories: DataFrame) -> DataFrame:
    """product_id, description and category_name for each categorised product.

    Category pairs listed twice count once; a code in two categories keeps both.
    """
    pairs = product_categories.select("stock_code", "category_id").distinct()
    named = pairs.join(categories.select("category_id", "category_name"), "category_id")
    return products.select("product_id", "stock_code", "description").join(named, "stock_code")


def top_products(
    facts: DataFrame,
    products: DataFrame,
    product_categories: DataFrame,
    categories: DataFrame,
    n: int = 20,
) -> DataFrame:
    """The n product-name and category groups with the highest revenue."""
    per_product = facts.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("total_amount").alias("_rev"),
        F.sum("quantity").alias("_qty"),
    )
    named = per_product.join(product_categories_of(products, product_categories, categories), "product_id")
    groups = named.groupBy(F.col("description").alias("product_name"), "category_name").agg(
        F.sum("_lines").cast("bigint").alias("times_purchased"),
        _sum_money("_rev").alias("total_revenue"),
        F.sum("_qty").cast("bigint").alias("total_quantity_sold"),
    )
    out = groups.select(
        "product_name",
        "category_name",
        "times_purchased",
        "total_revenue",
        rounded_ratio(F.col("total_revenue"), F.col("times_purchased")).alias("avg_sale_value"),
        "total_quantity_sold",
    )
    order = [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_last(), F.col("category_name").asc_nulls_last()]
    return out.orderBy(*order).limit(n)


def customer_segment(value: Column) -> Column:
    """VIP above 5000, Premium above 2000, Regular above 500, else New (null too)."""
    expr = None
    for name, bound in SEGMENT_BOUNDS:
        expr = (F.when if expr is None else expr.when)(value > bound, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_SEGMENT))


def customer_segments(customers: DataFrame) -> DataFrame:
    """Customers per spend segment with mean, largest and smallest spend."""
    value = F.col("lifetime_value")
    agg = customers.groupBy(customer_segment(value).alias("customer_segment")).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum(value).alias("_sum"),
        F.count(value).alias("_n"),
        F.max(value).alias("max_spend"),
        F.min(value).alias("min_spend"),
    )
    out = agg.select(
        "customer_segment",
        "customer_count",
        rounded_ratio(F.col("_sum"), F.col("_n")).alias("avg_spend"),
        F.col("max_spend").cast("decimal(12,2)"),
        F.col("min_spend").cast("decimal(12,2)"),
    )
    return out.orderBy(F.col("avg_spend").desc_nulls_first(), "customer_segment")


def country_performance(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, lines and customers per stored customer country."""
    per_customer = facts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_lines"), F.sum("total_amount").alias("_rev"))
    joined = per_customer.join(customers.select("customer_id", "country"), "customer_id")
    agg = joined.groupBy("country").agg(
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("_lines").cast("bigint").alias("transaction_count"),
        _sum_money("_rev").alias("total_revenue"),
    )
    out = agg.select(
        "country",
        "unique_customers",
        "transaction_count",
        "total_revenue",
        rounded_ratio(F.col("total_revenue"), F.col("transaction_count")).alias("avg_transaction_value"),
        rounded_ratio(F.col("total_revenue"), F.col("unique_customers")).alias("revenue_per_customer"),
    )
    return out.orderBy(F.col("total_revenue").desc_nulls_first(), F.col("country").asc_nulls_last())


def category_trends(
    facts: DataFrame,
    products: DataFrame,
    product_categories: DataFrame,
    categories: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Revenue and lines per category and month."""
    per_key = facts.groupBy("product_id", "date_id").agg(F.count(F.lit(1)).alias("_lines"), F.sum("total_amount").alias("_rev"))
    named = per_key.join(product_categories_of(products, product_categories, categories), "product_id")
    dated = named.join(dates.select("date_id", "year", "month"), "date_id")
    agg = dated.groupBy("category_name", "year", "month").agg(
        _sum_money("_rev").alias("monthly_revenue"),
        F.sum("_lines").cast("bigint").alias("transaction_count"),
    )
    return agg.orderBy(F.col("category_name").asc_nulls_last(), "year", "month")


def weekday_sales(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Lines, revenue, mean line value and customers per weekday, Monday first."""
    joined = facts.join(dates.select("date_id", "day_name"), "date_id")
    agg = joined.groupBy("day_name").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _sum_money("total_amount").alias("total_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    out = agg.select(
        "day_name",
        "transaction_count",
        "total_revenue",
        rounded_ratio(F.col("total_revenue"), F.col("transaction_count")).alias("avg_transaction_value"),
        "unique_customers",
    )
    day_order = F.array_position(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]), F.col("day_name"))
    return out.orderBy(day_order.asc_nulls_last(), "day_name")


def facts_between(facts: DataFrame, start, end, column: str = "invoice_date") -> DataFrame:
    """Facts with start <= invoice time <= end, inclusive.

    A date-only end is midnight at the start of that day, so later sales on
    that day are excluded. The predicate reaches the Parquet scan as a pushed
    filter, and with facts sorted by invoice time whole row groups are skipped.
    """
    return facts.filter(F.col(column).between(ntz_literal(start), ntz_literal(end)))


def product_frequency(facts: DataFrame, products: DataFrame, start, end, min_count: int = 5) -> DataFrame:
    """Product names sold more than min_count times in the range, with mean line value."""
    window = facts_between(facts, start, end)
    per_product = window.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"), F.sum("total_amount").alias("_rev"))
    named = per_product.join(products.select("product_id", "description"), "product_id")
    agg = named.groupBy(F.col("description").alias("product_name")).agg(
        F.sum("_lines").cast("bigint").alias("purchase_frequency"),
        F.sum("_rev").alias("_rev"),
    )
    out = agg.filter(F.col("purchase_frequency") > min_count).select(
        "product_name",
        "purchase_frequency",
        unrounded_ratio(F.col("_rev"), F.col("purchase_frequency")).alias("avg_sale_value"),
    )
    return out.orderBy(F.col("purchase_frequency").desc(), F.col("product_name").asc_nulls_last())


def facts_enriched(
    facts: DataFrame,
    dates: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    product_categories: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Each fact with its date, customer country, product and category; missing matches give nulls."""
    pairs = product_categories.select("stock_code", "category_id").distinct()
    cats = pairs.join(categories.select("category_id", "category_name"), "category_id", "left").select("stock_code", "category_name")
    wide = (
        facts.select("transaction_id", "invoice_no", "invoice_date", "quantity", "total_amount", "date_id", "customer_id", "product_id")
        .join(dates.select("date_id", "full_date", "year", "month", "day_name"), "date_id", "left")
        .join(customers.select("customer_id", "country"), "customer_id", "left")
        .join(products.select("product_id", "stock_code", "description").join(cats, "stock_code", "left"), "product_id", "left")
    )
    return wide.select(
        "transaction_id",
        "invoice_no",
        "invoice_date",
        "quantity",
        "total_amount",
        "full_date",
        "year",
        "month",
        "day_name",
        "country",
        "stock_code",
        "description",
        "category_name",
    )


def table_row_counts(customers: DataFrame, products: DataFrame, dates: DataFrame, facts: DataFrame) -> DataFrame:
    """Row count of each warehouse table, one row per table."""
    parts = [("dim_customers", customers), ("dim_products", products), ("dim_dates", dates), ("fact_transactions", facts)]
    counted = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in parts]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out


def approx_monthly_customers(facts: DataFrame, dates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per month (HyperLogLog++), one row per month with facts."""
    joined = facts.join(dates.select("date_id", "year", "month"), "date_id")
    agg = joined.groupBy("year", "month").agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
    return agg.orderBy("year", "month")


def hot_keys(facts: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    """The n stock codes and the n customers with the most fact rows, with their share of all facts."""
    total = facts.agg(F.count(F.lit(1)).alias("_all"))
    # Counting by id first leaves few rows to join, however hot a product is.
    by_product = facts.groupBy("product_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    codes = by_product.join(products.select("product_id", "stock_code"), "product_id").select(F.col("stock_code").alias("key_value"), "fact_rows")
    customers = facts.filter(F.col("customer_id").isNotNull()).groupBy(F.col("customer_id").cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("fact_rows"))

    def largest(counts: DataFrame, kind: str) -> DataFrame:
        order = [F.col("fact_rows").desc(), F.col("key_value").asc()]
        top = counts.orderBy(*order).limit(n)
        return top.select(F.lit(kind).alias("key_type"), "key_value", "fact_rows", F.row_number().over(Window.orderBy(*order)).alias("rank"))

    top = largest(codes, "stock_code").unionByName(largest(customers, "customer_id"))
    return top.join(F.broadcast(total)).select("key_type", "key_value", "fact_rows", (F.col("fact_rows") / F.col("_all")).alias("line_share"), "rank")


#: Days after the first purchase within which a customer counts as returning.
REPEAT_WINDOWS = (30, 60, 90)


def repeat_purchases(facts: DataFrame) -> DataFrame:
    """Per month of first purchases: customers, and the share of them who buy again within 30, 60 and 90 days.

    Several invoices on the first day are one purchase. Facts are reduced to
    one row per customer and day before any shuffle, so a busy customer holds a
    row per calendar day at most.
    """
    bought = facts.where("customer_id IS NOT NULL AND invoice_date IS NOT NULL")
    days = bought.select("customer_id", F.to_date("invoice_date").alias("day")).distinct()
    by_customer = Window.partitionBy("customer_id").orderBy("day")
    firsts = days.select(
        "day",
        F.datediff(F.lead("day").over(by_customer), F.col("day")).alias("days_to_next"),
        F.row_number().over(by_customer).alias("nth"),
    ).where("nth = 1")
    shares = [(F.count_if(F.col("days_to_next") <= n) / F.count(F.lit(1))).alias(f"repeat_share_{n}") for n in REPEAT_WINDOWS]
    return firsts.groupBy(F.year("day").alias("year"), F.month("day").alias("month")).agg(F.count(F.lit(1)).alias("customers"), *shares)
