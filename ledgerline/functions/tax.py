"""The stored tax function: a price including tax, rounded to cents."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import MONEY_TYPE, round_money

DEFAULT_TAX_RATE = 0.21


def calculate_tax(price: Column | str, rate: float = DEFAULT_TAX_RATE) -> Column:
    """``price * (1 + rate)`` on the exact decimal price, rounded half away from zero."""
    c = F.col(price) if isinstance(price, str) else price
    factor = F.lit(f"{1 + rate:.6f}").cast("decimal(10,6)")
    return round_money(c.cast(MONEY_TYPE) * factor)


def register_calculate_tax(
    spark: SparkSession, database: str = "gold", rate: float = DEFAULT_TAX_RATE
) -> str:
    """Store ``<database>.calculate_tax(price DOUBLE)`` in the catalog as a SQL function.

    The body is plain SQL, so Spark inlines it into whole-stage code generation; no
    Python runs per row.  Returns the qualified function name.
    """
    name = f"{database}.calculate_tax"
    spark.sql(
        f"""
        CREATE OR REPLACE FUNCTION {name}(price DOUBLE)
        RETURNS DOUBLE
        RETURN CAST(ROUND(CAST(price AS {MONEY_TYPE}) * CAST('{1 + rate:.6f}' AS DECIMAL(10,6)), 2) AS DOUBLE)
        """
    )
    return name
