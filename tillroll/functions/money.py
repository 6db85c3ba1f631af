"""Exact money arithmetic on decimals.

Prices arrive as doubles. Casting a double to a decimal in Spark goes through
its shortest decimal text and rounds half away from zero, so 0.001 stays 0.001
and 2.675 rounds to 2.68.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F

# Unrounded price: six places hold every export price exactly, and a fixed
# scale keeps sums independent of partitioning.
PRICE_TYPE = "decimal(18,6)"
LINE_AMOUNT_TYPE = "decimal(38,6)"
STORED_PRICE_TYPE = "decimal(10,2)"
STORED_AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"


def _finite(price: Column) -> Column:
    return F.when(F.isnan(price), F.lit(None)).otherwise(price)


def exact_price(price: Column) -> Column:
    """The price as an exact decimal; NaN becomes null."""
    return _finite(price).cast(PRICE_TYPE)


def stored_price(price: Column) -> Column:
    """The price rounded half away from zero to cents, as the fact table stores it."""
    return _finite(price).cast(STORED_PRICE_TYPE)


def line_amount(quantity: Column, price: Column) -> Column:
    """Quantity times the unrounded price, exact."""
    return (quantity.cast("decimal(20,0)") * exact_price(price)).cast(LINE_AMOUNT_TYPE)


def stored_amount(quantity: Column, price: Column) -> Column:
    """Quantity times the price rounded to cents, as the fact table stores it."""
    return (quantity.cast("decimal(10,0)") * stored_price(price)).cast(STORED_AMOUNT_TYPE)


def round_cents(amount: Column, result_type: str = STORED_AMOUNT_TYPE) -> Column:
    """Round a decimal half away from zero to two places."""
    return F.round(amount, 2).cast(result_type)


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2, result_type: str = TOTAL_TYPE) -> Column:
    """numerator / denominator rounded half away from zero, computed exactly.

    Decimal division in Spark first rounds to a limited scale, and rounding that
    result again can move a mean that sits just below a half-cent. Integral
    division of exact decimals avoids the double rounding:
    round(n / d, p) = sign(n) * ((2 |n| 10^p + d) div 2d) / 10^p, for d > 0.
    Null when the denominator is null or not positive.
    """
    den = denominator.cast("decimal(38,6)")
    doubled = F.abs(numerator).cast("decimal(38,6)") * F.lit(2 * 10**places)
    units = F.call_function("div", doubled + den, den * F.lit(2))
    signed = F.when(numerator < 0, -units).otherwise(units)
    value = signed.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-places))
    return F.when(den > 0, value.cast(result_type))


def unrounded_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
