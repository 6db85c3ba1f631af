"""Retail invoice analytics on Spark.

Cleans raw invoice lines, loads them into a star schema (customers, products,
dates, facts), keeps a monthly rollup, checks data quality and produces the
sales reports, all as Spark DataFrame plans.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
