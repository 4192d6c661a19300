"""Column expressions shared by the operators: dates, money, text and flags."""

from partnerbook.functions.dates import month_label, month_start, order_day, unpadded_month_label
from partnerbook.functions.money import as_double, line_total, round_cents
from partnerbook.functions.text import clean_code, gold_answer, null_like

__all__ = [
    "as_double",
    "clean_code",
    "gold_answer",
    "line_total",
    "month_label",
    "month_start",
    "null_like",
    "order_day",
    "round_cents",
    "unpadded_month_label",
]
