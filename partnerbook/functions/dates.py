"""Date expressions: order days from dirty text, month labels and month starts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ten characters in the form year-month-day, each part zero-padded.
ISO_DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def order_day(text: Column | str) -> Column:
    """Calendar date in the first ten characters of ``text`` written ``yyyy-MM-dd``.

    Any time part after the date is ignored. NULL, empty text, day-first dates and
    impossible dates such as ``0000-00-00`` or ``2019-02-30`` give NULL.
    """
    head = F.substring(F.col(text) if isinstance(text, str) else text, 1, 10)
    return F.when(head.rlike(ISO_DAY_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def month_label(day: Column | str) -> Column:
    """Zero-padded ``yyyy-MM`` label of a date, which sorts correctly as text."""
    return F.date_format(day, "yyyy-MM")


def unpadded_month_label(day: Column | str) -> Column:
    """``y-M`` label without zero padding (``2021-3``), as the original report writes it."""
    return F.date_format(day, "y-M")


def month_start(day: Column | str) -> Column:
    """First day of the date's month, the partition value of monthly tables."""
    return F.trunc(day, "month")
