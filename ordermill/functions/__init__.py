"""Column expressions shared by the operators: date reading, money and text forms."""

from ordermill.functions.dates import (
    calendar_columns,
    day_of_week_sunday0,
    months_between_calendar,
    order_date_of,
    order_time_of,
    seconds_of,
)
from ordermill.functions.money import exact_amount, line_total, money_mean, round_cents
from ordermill.functions.text import canonical_country, canonical_payment_method, money_label, strip_space

__all__ = [
    "calendar_columns",
    "canonical_country",
    "canonical_payment_method",
    "day_of_week_sunday0",
    "exact_amount",
    "line_total",
    "money_label",
    "money_mean",
    "months_between_calendar",
    "order_date_of",
    "order_time_of",
    "round_cents",
    "seconds_of",
    "strip_space",
]
