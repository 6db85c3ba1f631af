"""Building blocks of the DuckDB reference SQL that tests compare jobs with.

The SQL states what each job returns in plain relational terms over the same
tables (registered as views under their table names). DuckDB divides decimals
as doubles, so every rounded mean is computed on integer cents:
round(n / d) = sign * ((2|n| + |d|) // 2|d|).
"""

from __future__ import annotations

from tillroll.schemas import MAX_QUANTITY, NULL_TOKENS

TOKENS = ", ".join(f"'{t}'" for t in NULL_TOKENS)

# Unicode white space as Java's (?U)\s sees it, plus the separator controls.
SPACE = r"[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def nz(col: str) -> str:
    """The column, or NULL when it holds a missing-value marker."""
    return f"(CASE WHEN {col} IN ({TOKENS}) THEN NULL ELSE {col} END)"


def strip(col: str) -> str:
    return f"regexp_replace({col}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def upper_full(col: str) -> str:
    # DuckDB keeps ß when upper-casing; full Unicode rules give SS.
    return f"upper(replace({col}, 'ß', 'SS'))"


def cents(price: str) -> str:
    """A double price rounded half away from zero to cents, via its shortest text."""
    return f"CAST(CAST({price} AS VARCHAR) AS DECIMAL(10,2))"


def exact_price(price: str) -> str:
    return f"CAST(CAST({price} AS VARCHAR) AS DECIMAL(18,6))"


def int_round_ratio(n: str, d: str) -> str:
    """Integer n / d rounded half away from zero, as an integer."""
    return f"((CASE WHEN ({n}) < 0 THEN -1 ELSE 1 END) * (CASE WHEN ({d}) < 0 THEN -1 ELSE 1 END) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"


def money_mean(total: str, count: str) -> str:
    """A two-place decimal total divided by a count, rounded to cents, as DECIMAL(22,2)."""
    c = f"CAST(({total}) * 100 AS HUGEINT)"
    return f"CAST(CAST({int_round_ratio(c, count)} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2))"


def growth(cur: str, prev: str) -> str:
    """(cur - prev) / prev x 100 rounded to two places, as DOUBLE; NULL when prev is NULL or 0."""
    n = f"CAST((({cur}) - ({prev})) * 100 AS HUGEINT) * 10000"
    d = f"CAST(({prev}) * 100 AS HUGEINT)"
    return f"(CASE WHEN ({prev}) <> 0 THEN CAST(CAST({int_round_ratio(n, d)} AS DECIMAL(38,0)) * 0.01 AS DOUBLE) END)"


def clean_ctes(partition_extra: str = "") -> str:
    """CTEs raw_n (markers as NULL), dedup (first of equal lines) and clean (clean lines)."""
    keys = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"
    part = f"{partition_extra}, {keys}" if partition_extra else keys
    fmt = "'%m/%d/%Y %H:%M'"
    return f"""
raw_n AS (
  SELECT line_id, file_name, {nz('invoice_no')} AS invoice_no, {nz('stock_code')} AS stock_code,
         {nz('description')} AS description, quantity, {nz('invoice_date')} AS invoice_date, unit_price,
         {nz('customer_id')} AS customer_id, {nz('country')} AS country
  FROM invoice_lines),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY line_id) AS rn FROM raw_n) WHERE rn = 1),
clean AS (
  SELECT line_id, file_name, invoice_no, stock_code, {upper_full(strip('description'))} AS description,
         CAST(quantity AS INTEGER) AS quantity, strptime(invoice_date, {fmt}) AS invoice_date, unit_price,
         CAST(customer_id AS INTEGER) AS customer_id, {strip('country')} AS country,
         CAST(CAST(quantity AS DECIMAL(18,0)) * {exact_price('unit_price')} AS DECIMAL(38,6)) AS total_amount,
         CAST(quantity AS DECIMAL(18,0)) * {cents('unit_price')} AS stored_amount
  FROM dedup
  WHERE customer_id IS NOT NULL AND description IS NOT NULL
    AND NOT coalesce(starts_with(invoice_no, 'C'), false)
    AND quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)
    AND quantity <= {MAX_QUANTITY})"""
