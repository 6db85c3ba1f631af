"""Calendar attributes of invoice times and dates."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, functions as F

from tillroll.schemas import INVOICE_TIME_FORMAT


def parse_invoice_time(text: Column) -> Column:
    """Parse M/d/yyyy H:mm into a timestamp without time zone.

    Under ANSI mode a value in another format raises; without it, the explicit
    check below raises instead, so a bad date always fails the job.
    """
    parsed = F.to_timestamp_ntz(text, F.lit(INVOICE_TIME_FORMAT))
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable invoice date: "), text)),
    ).otherwise(parsed)


def weekday_monday0(d: Column) -> Column:
    """Day of the week with Monday = 0 ... Sunday = 6."""
    return F.weekday(d)


def month_name(d: Column) -> Column:
    """Full English month name (January)."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English day name (Monday)."""
    return F.date_format(d, "EEEE")


def date_attributes(full_date: Column) -> dict[str, Column]:
    """Date-dimension attributes; week is ISO 8601 while year stays calendar."""
    return {
        "year": F.year(full_date),
        "quarter": F.quarter(full_date),
        "month": F.month(full_date),
        "month_name": month_name(full_date),
        "week": F.weekofyear(full_date),
        "day_of_month": F.dayofmonth(full_date),
        "day_of_week": weekday_monday0(full_date),
        "day_name": day_name(full_date),
        "is_weekend": weekday_monday0(full_date).isin(5, 6),
    }


def ntz_literal(value) -> Column:
    """A timestamp without time zone from a datetime, a date (its midnight) or text.

    Built from text, so neither the session time zone nor the local zone of
    the Python process can shift it.
    """
    if isinstance(value, datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")
