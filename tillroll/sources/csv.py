"""Reading invoice export CSV files.

Exports are headed CSV files with the fields InvoiceNo, StockCode, Description,
Quantity, InvoiceDate, UnitPrice, CustomerID and Country. Columns are found by
header name, a doubled quote inside quotes is a quote, spaces and tabs are
kept, and a whole field equal to a missing-value marker is null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tillroll.functions.text import null_if_token
from tillroll.schemas import CSV_HEADER

# Spark decodes bytes that are not valid UTF-8 as this replacement character.
REPLACEMENT_CHAR = "�"

_NUMERIC_FIELDS = {"Quantity": "bigint", "UnitPrice": "double"}

# All text that casts to bigint: digits with a sign, white space and control characters around them.
_WHOLE_NUMBER = r"^[\x00-\x20\x7f]*[+-]?[0-9]+[\x00-\x20\x7f]*$"
# All text that casts to double: decimal and hexadecimal numbers, infinities and NaN, with white space around them.
_NUMBER = (
    r"(?i)^[\x00-\x20]*[+-]?(nan|inf(inity)?|([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?[fd]?"
    r"|0x[0-9a-f]*\.?[0-9a-f]*p[+-]?[0-9]+[fd]?)[\x00-\x20]*$"
)


def _reader(spark: SparkSession, encoding: str, multi_line: bool):
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)  # a file whose header differs fails instead of being read by position
    )


def _typed(col: str, header: str) -> Column:
    value = null_if_token(F.regexp_replace(header, REPLACEMENT_CHAR, ""))
    if header in _NUMERIC_FIELDS:
        # ANSI casts: a non-numeric quantity or price fails the read.
        return value.cast(_NUMERIC_FIELDS[header]).alias(col)
    return value.alias(col)


def read_transactions(spark: SparkSession, paths: str | list[str], multi_line: bool = False) -> DataFrame:
    """Export lines with fixed types: Quantity bigint, UnitPrice double, the rest text.

    Undecodable bytes are dropped. multi_line allows quoted newlines but stops
    Spark from splitting a file across tasks, so it is off unless asked for.
    """
    text = _reader(spark, "UTF-8", multi_line).csv(paths)
    return text.select(*[_typed(col, header) for header, col in CSV_HEADER.items()])


def as_number(c: Column, kind: str = "double") -> Column:
    """The text as a double or bigint, null if it is none.

    A failed cast costs an exception for each value, which takes far longer
    than reading it, so only text that looks like a number is cast.
    """
    return F.when(c.rlike(_WHOLE_NUMBER if kind == "bigint" else _NUMBER), c.try_cast(kind))


# What the text of a value can be read as; the largest kind of a column decides its type.
_INTEGER, _REAL, _TEXT = 1, 2, 3


def _kind(c: Column) -> Column:
    """Kind of a value, null if it is missing."""
    return (
        F.when(null_if_token(c).isNull(), F.lit(None))
        .when(as_number(c, "bigint").isNotNull(), F.lit(_INTEGER))
        .when(as_number(c).isNotNull(), F.lit(_REAL))
        .otherwise(F.lit(_TEXT))
    )


def read_inferred(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Exports with column types inferred from the data, as pandas' reader infers them.

    One aggregation pass decides each column's type: integer text with no
    missing value is bigint; numeric text (or integers with missing values) is
    double; anything else is text. Columns keep their header names.
    """
    text = _reader(spark, encoding, False).csv(path)
    cols = text.columns
    found = text.agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.max(_kind(F.col(c))).alias(f"{i}_kind") for i, c in enumerate(cols)],
        *[F.count(null_if_token(F.col(c))).alias(f"{i}_present") for i, c in enumerate(cols)],
    ).first()
    typed = []
    for i, c in enumerate(cols):
        value = null_if_token(F.col(c))
        if found[f"{i}_kind"] == _TEXT:
            typed.append(value.alias(c))
        elif found[f"{i}_kind"] == _INTEGER and found[f"{i}_present"] == found["lines"]:
            typed.append(value.cast("bigint").alias(c))
        else:
            typed.append(value.cast("double").alias(c))
    return text.select(*typed)


def _relative(path_col: Column, root: str) -> Column:
    """A file's path below root, as written (the export's file name); of a part, that of its export."""
    bare = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/")
    return F.regexp_replace(F.element_at(F.split(path_col, re.escape(bare + "/")), -1), r"(?s)^(.*?\.csv)/.*$", "$1")


def read_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed export lines with their file name (below root) and 1-based line number in the file.

    An export is a .csv file, or a .csv folder of headed parts that follow each
    other in order of their names.

    Line numbers come without a sort of the whole file into one task: each
    input split counts its rows, per-file offsets are summed over the splits in
    file order, and a row's number is its split's offset plus its position in
    the split (monotonically_increasing_id counts rows in read order).
    """
    reader = _reader(spark, "UTF-8", False).option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
    text = reader.csv(root)
    typed = text.select(
        *[_typed(col, header) for header, col in CSV_HEADER.items()],
        _relative(F.col("_metadata.file_path"), root).alias("file_name"),
        F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start")).alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    splits = typed.groupBy("file_name", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per input split, so lines stay where they are read.
    numbered = typed.join(F.broadcast(offsets), ["file_name", "_block"])
    line_number = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint")
    return numbered.select("file_name", line_number.alias("line_number"), *CSV_HEADER.values())


def land_exports(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Land CSV exports as a typed Parquet table partitioned by export file; returns it read back."""
    read_export_lines(spark, root).write.mode("overwrite").partitionBy("file_name").parquet(target)
    landed = spark.read.parquet(target)
    return landed.select("file_name", "line_number", *CSV_HEADER.values())
