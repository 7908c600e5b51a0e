"""Exact money arithmetic.

Billing amounts arrive as doubles.  Summing doubles
makes totals, and therefore ranks and ties, depend on addition order, which on
a cluster is the shuffle order.  Amounts are therefore summed as decimals and
only the final total is reported as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used while summing money: 20 integer digits, 18 decimals.
MONEY = "decimal(38,18)"


def as_money(c: Column) -> Column:
    """A double as the decimal that stands for it.

    An amount without one (NaN, infinite, 20 digits too large or too small) is an
    error, as a total without it would be wrong.
    """
    amount = c.try_cast(MONEY)
    message = F.concat(F.lit("not an amount of money that can be summed exactly: "), c.cast("string"))
    return F.when(c.isNull() | (amount.cast("double") == c), amount).otherwise(F.raise_error(message))


def exact_sum(c: Column) -> Column:
    """Decimal sum of ``c`` (NULLs ignored, NULL when all are NULL)."""
    return F.sum(as_money(c))


def exact_sum_where(cond: Column, c: Column) -> Column:
    """Decimal sum of ``c`` over rows where ``cond`` is true."""
    return F.sum(F.when(cond, as_money(c)))


def to_double(c: Column) -> Column:
    return c.cast("double")
