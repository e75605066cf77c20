"""Column expressions shared by the operators."""

from breakline.functions.dates import (
    date_form,
    date_sequence,
    day_text,
    exact_day,
    is_exact_form,
    loose_day,
    month_text,
    relative_day,
    text_to_day,
)
from breakline.functions.keys import normalize_waybill, route_key, route_key_strict
from breakline.functions.labels import fill_label, missing_form
from breakline.functions.numeric import (
    decimal_change,
    decimal_ratio,
    double_rate,
    null_if_zero,
    round_half_even,
)

__all__ = [
    "date_form",
    "date_sequence",
    "day_text",
    "decimal_change",
    "decimal_ratio",
    "double_rate",
    "exact_day",
    "fill_label",
    "is_exact_form",
    "loose_day",
    "missing_form",
    "month_text",
    "normalize_waybill",
    "null_if_zero",
    "relative_day",
    "round_half_even",
    "route_key",
    "route_key_strict",
    "text_to_day",
]
