"""Column expressions shared by every job: money, text and dates."""

from saleslake.functions.dates import calendar_month, calendar_year, to_local_timestamp
from saleslake.functions.money import (
    as_cents,
    exact_line_amount,
    half_even_line_total,
    line_total_cents,
    round_half_up_cents,
    sum_cents,
    to_double,
)
from saleslake.functions.text import full_name, is_blank, trim_spaces

__all__ = [
    "as_cents",
    "calendar_month",
    "calendar_year",
    "exact_line_amount",
    "full_name",
    "half_even_line_total",
    "is_blank",
    "line_total_cents",
    "round_half_up_cents",
    "sum_cents",
    "to_double",
    "to_local_timestamp",
    "trim_spaces",
]
