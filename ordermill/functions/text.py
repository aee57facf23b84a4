"""Text forms used to group spelling variants of landed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_space(x: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(x, r"^\s+|\s+$", "")


def canonical_payment_method(x: Column) -> Column:
    """Payment method without surrounding white space, lower case."""
    return F.lower(strip_space(x))


def canonical_country(x: Column) -> Column:
    """Country code without surrounding white space, upper case."""
    return F.upper(strip_space(x))


def money_label(x: Column, decimals: int = 2) -> Column:
    """A money amount as display text: `$` and thousands separators, e.g. `$1,234.50`.

    `format_number` rounds half to even at `decimals` places; NULL stays NULL.
    """
    return F.when(x.isNotNull(), F.concat(F.lit("$"), F.format_number(x, decimals)))
