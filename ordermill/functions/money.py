"""Money expressions.

Money is exact decimal throughout. Means are stored in cents, rounded half away
from zero, and computed as sum over count so a large group is rounded once
(casting a decimal `avg` can round twice and land a cent off).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents(x: Column, to: str = "decimal(10,2)") -> Column:
    """Round a decimal half away from zero to cents and cast it to `to`."""
    return F.round(x, 2).cast(to)


def money_mean(x: Column | str, to: str = "decimal(10,2)") -> Column:
    """Aggregate: mean of the non-null values in cents; NULL when there are none."""
    col = F.col(x) if isinstance(x, str) else x
    n = F.count(col)
    return F.when(n > 0, round_cents(F.sum(col) / n, to))


def ratio_cents(total: Column, n: Column, to: str = "decimal(10,2)") -> Column:
    """`total / n` in cents, rounded half away from zero; NULL when n is 0 or NULL."""
    return F.when(n > 0, round_cents(total / n, to))


def line_total(price: Column, quantity: Column) -> Column:
    """Price times quantity as decimal(12,2); NULL when either is NULL."""
    return (price * quantity).cast("decimal(12,2)")


def exact_amount(price: Column, quantity: Column) -> Column:
    """A landed price, in cents, times quantity, for any number of units; NULL when either is NULL."""
    return price.cast("decimal(18,2)") * quantity.cast("decimal(19,0)")
