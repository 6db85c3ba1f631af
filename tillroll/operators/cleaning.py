"""Cleaning of raw invoice lines.

The rules run in a fixed order: exact duplicates go first, then lines without
a customer or description, then the fields are parsed, then cancellations,
non-positive lines and quantities above the cap are dropped. Deduplication
comes before any text cleaning, so lines that differ only in case or padding
both survive.

Every rule is a plain predicate on columns, so Catalyst pushes the row filters
below the deduplicating aggregation (they only read its grouping keys) and as
far as the Parquet scan where it can; the aggregation itself is combined
map-side, so a hot group of repeated lines never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillroll.functions.calendar import parse_invoice_time, weekday_monday0
from tillroll.functions.money import line_amount, stored_amount, stored_price, rounded_ratio
from tillroll.functions.text import normalize_description, null_if_token, strip_space
from tillroll.schemas import CANCELLED_PREFIX, MAX_QUANTITY, NULL_TOKENS, RAW_FIELDS, TEXT_FIELDS

# Rule names in the order the rules run; "duplicate" is the first.
RULES = [
    "duplicate",
    "missing_customer",
    "missing_description",
    "cancelled",
    "not_positive",
    "over_quantity_cap",
]


def with_null_tokens(raw: DataFrame) -> DataFrame:
    """Turn whole-field missing-value markers in text columns into nulls."""
    return raw.withColumns({c: null_if_token(F.col(c)) for c in TEXT_FIELDS if c in raw.columns})


def first_of_equal_lines(raw: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """line_id of the first line of each group equal in all eight raw fields,
    with the fields (missing-value markers as null).

    With columns in `within` (such as file_name), only lines that agree in them
    are compared.

    Nulls compare equal and text compares exactly. min(line_id) is a hash
    aggregate combined map-side, so a large group of repeats is reduced
    before the shuffle.
    """
    lines = with_null_tokens(raw.select("line_id", *within, *RAW_FIELDS))
    return lines.groupBy(*within, *RAW_FIELDS).agg(F.min("line_id").alias("line_id"))


def drop_exact_duplicates(raw: DataFrame) -> DataFrame:
    """The first line (smallest line_id) of each group of equal lines, exactly as written.

    Lines move once, to meet their equals. What a group's fields do not tell of
    its first line is its file and how missing values and zeros were written:
    few combinations, so each gets a number, which the groups carry along.
    """
    zero = F.when(F.col("unit_price") == 0, F.col("unit_price").cast("string"))
    markers = [F.when(F.col(c).isin(NULL_TOKENS), F.col(c)).alias(c) for c in TEXT_FIELDS]
    written = F.struct("file_name", zero.alias("unit_price"), *markers).alias("written")
    lines = with_null_tokens(raw.select("line_id", written, *RAW_FIELDS))
    forms = F.broadcast(lines.groupBy("written").agg(F.min("line_id").alias("form")))
    first = lines.join(forms, "written").groupBy(*RAW_FIELDS).agg(F.min("line_id").alias("line_id"), F.min_by("form", "line_id").alias("form"))
    as_written = {c: F.coalesce(F.col(f"written.{c}"), F.col(c)) for c in TEXT_FIELDS}
    as_written["unit_price"] = F.coalesce(F.col("written.unit_price").cast("double"), F.col("unit_price"))
    kept = first.join(forms, "form").withColumns({"file_name": F.col("written.file_name"), **as_written})
    return kept.select(*raw.columns)


def has_customer() -> Column:
    """Customer present; expects markers already turned into nulls."""
    return F.col("customer_id").isNotNull()


def has_description() -> Column:
    """Description present; expects markers already turned into nulls."""
    return F.col("description").isNotNull()


def is_cancelled(prefix: str = CANCELLED_PREFIX) -> Column:
    """Invoice number starts with the (case-sensitive) prefix; a null number is kept."""
    return F.coalesce(F.col("invoice_no").startswith(prefix), F.lit(False))


def is_positive() -> Column:
    """Quantity and price above zero; a null or NaN price fails."""
    price = F.col("unit_price")
    return F.coalesce((F.col("quantity") > 0) & (price > 0) & ~F.isnan(price), F.lit(False))


def within_cap(max_quantity: int = MAX_QUANTITY) -> Column:
    return F.coalesce(F.col("quantity") <= max_quantity, F.lit(False))


def parsed_customer(c: Column) -> Column:
    """Customer id as int, null when missing; any other non-integer text fails the job."""
    present = null_if_token(c)
    as_int = present.try_cast("int")
    return F.when(
        present.isNotNull() & as_int.isNull(),
        F.raise_error(F.concat(F.lit("customer id is not an integer: "), present)),
    ).otherwise(as_int)


def require(df: DataFrame, column: str) -> DataFrame:
    """Drop lines whose column is null or a missing-value marker."""
    return df.filter(null_if_token(F.col(column)).isNotNull())


def cast_types(df: DataFrame) -> DataFrame:
    """Parse invoice time and customer id; quantity as bigint, price as double."""
    return df.select(
        "line_id",
        parse_invoice_time(null_if_token(F.col("invoice_date"))).alias("invoice_date"),
        parsed_customer(F.col("customer_id")).alias("customer_id"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("unit_price").cast("double").alias("unit_price"),
    )


def drop_cancelled(df: DataFrame, prefix: str = CANCELLED_PREFIX) -> DataFrame:
    return df.filter(~is_cancelled(prefix))


def keep_positive(df: DataFrame) -> DataFrame:
    return df.filter(is_positive())


def cap_quantity(df: DataFrame, max_quantity: int = MAX_QUANTITY) -> DataFrame:
    return df.filter(within_cap(max_quantity))


def with_line_total(df: DataFrame) -> DataFrame:
    """total_amount = quantity x unrounded price, exact decimal(38,6)."""
    return df.withColumn("total_amount", line_amount(F.col("quantity"), F.col("unit_price")))


def with_time_features(df: DataFrame, ts: str = "invoice_date") -> DataFrame:
    t = F.col(ts)
    return df.withColumns(
        {
            "year": F.year(t),
            "month": F.month(t),
            "day": F.dayofmonth(t),
            "day_of_week": weekday_monday0(t),
            "hour": F.hour(t),
        }
    )


def normalize_text(df: DataFrame) -> DataFrame:
    """Description trimmed and upper-cased; country trimmed, case kept."""
    return df.withColumns(
        {
            "description": normalize_description(null_if_token(F.col("description"))),
            "country": strip_space(null_if_token(F.col("country"))),
        }
    )


def _parses() -> Column:
    """True for a line whose date and customer id parse; raises for one that does not."""
    date_ok = parse_invoice_time(F.col("invoice_date")).isNotNull() | F.col("invoice_date").isNull()
    customer_ok = parsed_customer(F.col("customer_id")).isNotNull() | F.col("customer_id").isNull()
    return date_ok & customer_ok


def _parse_checked(df: DataFrame) -> DataFrame:
    # The check is a filter right after the description rule: filters keep
    # their order when Catalyst combines them, so every line that survives
    # the missing-value rules is checked, and a bad date or customer id fails
    # the job even on a line a later rule would drop.
    df = df.filter(_parses())
    return df.withColumns(
        {
            "invoice_date": parse_invoice_time(F.col("invoice_date")),
            "customer_id": parsed_customer(F.col("customer_id")),
        }
    )


def _parsed_sales(raw: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Parsed lines that are no repeats and have a customer and a description, cancelled ones included."""
    deduped = first_of_equal_lines(raw, within)
    return _parse_checked(deduped.filter(has_customer()).filter(has_description()))


def cancelled_lines(raw: DataFrame, prefix: str = CANCELLED_PREFIX) -> DataFrame:
    """The lines that the cleaning drops because their invoice was cancelled, parsed."""
    return _parsed_sales(raw).filter(is_cancelled(prefix))


def clean(
    raw: DataFrame,
    max_quantity: int = MAX_QUANTITY,
    prefix: str = CANCELLED_PREFIX,
    within: tuple[str, ...] = (),
) -> DataFrame:
    """Clean lines with amount and calendar columns: the input of every load.

    within=("file_name",) cleans each export file on its own, in one pass, and
    keeps that column.
    """
    parsed = _parsed_sales(raw, within)
    survivors = parsed.filter(~is_cancelled(prefix)).filter(is_positive()).filter(within_cap(max_quantity))
    out = normalize_text(with_time_features(with_line_total(survivors)))
    return out.select(
        "line_id",
        "invoice_no",
        "stock_code",
        "description",
        F.col("quantity").cast("int").alias("quantity"),
        "invoice_date",
        "unit_price",
        "customer_id",
        "country",
        "total_amount",
        "year",
        "month",
        "day",
        "day_of_week",
        "hour",
        *within,
    )


def _first_failed_rule(max_quantity: int, prefix: str) -> Column:
    """Name of the first rule a deduplicated line fails, or null if it is clean."""
    parse_ok = parse_invoice_time(F.col("invoice_date")).isNotNull() | F.col("invoice_date").isNull()
    customer_ok = F.col("customer_id").try_cast("int").isNotNull() | parsed_customer(F.col("customer_id")).isNotNull()
    return (
        F.when(~has_customer(), F.lit("missing_customer"))
        .when(~has_description(), F.lit("missing_description"))
        # Parsing raises on a bad date or customer id, so this branch never matches.
        .when(~(parse_ok & customer_ok), F.raise_error(F.lit("unparseable invoice line")))
        .when(is_cancelled(prefix), F.lit("cancelled"))
        .when(~is_positive(), F.lit("not_positive"))
        .when(~within_cap(max_quantity), F.lit("over_quantity_cap"))
    )


def rejected_lines(raw: DataFrame, max_quantity: int = MAX_QUANTITY, prefix: str = CANCELLED_PREFIX) -> DataFrame:
    """Every line the cleaning removes, with the first rule it fails.

    Repeats are found by an anti-join on line_id against the kept lines, a
    unique key, so the join has no hot key however large a duplicate group is.
    """
    deduped = first_of_equal_lines(raw)
    repeats = raw.select("line_id").join(deduped.select("line_id"), "line_id", "left_anti")
    repeats = repeats.withColumn("rule", F.lit("duplicate"))
    failed = deduped.select("line_id", _first_failed_rule(max_quantity, prefix).alias("rule"))
    return repeats.unionByName(failed.filter(F.col("rule").isNotNull()))


def cleaning_funnel(raw: DataFrame, max_quantity: int = MAX_QUANTITY, prefix: str = CANCELLED_PREFIX) -> DataFrame:
    """Lines left and removed after each rule, with the share of raw lines kept."""
    deduped = first_of_equal_lines(raw)
    rule = _first_failed_rule(max_quantity, prefix)
    counts = deduped.select(rule.alias("rule")).agg(
        F.count(F.lit(1)).alias("deduped"),
        *[F.count_if(F.col("rule") == r).alias(r) for r in RULES[1:]],
    )
    total = raw.select(F.count(F.lit(1))).scalar()
    counts = counts.select("*", total.alias("raw"))
    removed = [F.col("raw") - F.col("deduped")] + [F.col(r) for r in RULES[1:]]
    stages = [F.struct(F.lit(0).alias("stage"), F.lit("raw").alias("rule"), F.col("raw").alias("rows_after"), F.lit(0).cast("bigint").alias("rows_removed"))]
    left = F.col("raw")
    for i, (name, gone) in enumerate(zip(RULES, removed), start=1):
        left = left - gone
        stages.append(
            F.struct(
                F.lit(i).alias("stage"),
                F.lit(name).alias("rule"),
                left.alias("rows_after"),
                gone.cast("bigint").alias("rows_removed"),
            )
        )
    rows = counts.select("raw", F.inline(F.array(*stages)))
    return rows.select(
        F.col("stage").cast("int"),
        "rule",
        F.col("rows_after").cast("bigint"),
        "rows_removed",
        rounded_ratio(F.col("rows_after") * 100, F.col("raw")).cast("double").alias("pct_retained"),
    )


def stored_amounts(clean_lines: DataFrame) -> DataFrame:
    """Price rounded to cents and the amount as the fact table stores it."""
    return clean_lines.select(
        "line_id",
        stored_price(F.col("unit_price")).alias("unit_price"),
        stored_amount(F.col("quantity"), F.col("unit_price")).alias("total_amount"),
    )
