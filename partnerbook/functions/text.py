"""Text expressions: null-like values, code cleanup and the gold-tier flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# Flag spellings that mean yes and no, after trimming and lower-casing.
GOLD_YES = ("1", "true", "s")
GOLD_NO = ("0", "false", "n")


def null_like(column: str, data_type: DataType) -> Column:
    """True where a value counts as missing for a not-null rule.

    NULL always counts. Text also counts when it is exactly empty or reads ``NaN``
    in any letter case; floating columns also count when NaN. Whitespace-only text
    is a value.
    """
    c = F.col(column)
    if isinstance(data_type, StringType):
        return c.isNull() | (c == "") | (F.lower(c) == "nan")
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def clean_code(code: Column | str) -> Column:
    """Code with surrounding white space removed and letters upper-cased."""
    c = F.col(code) if isinstance(code, str) else code
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def gold_answer(flag: Column | str) -> Column:
    """Decode one gold-tier flag: True for yes, False for no, NULL when unknown."""
    f = F.lower(F.trim(F.col(flag) if isinstance(flag, str) else flag))
    return F.when(f.isin(*GOLD_YES), F.lit(True)).when(f.isin(*GOLD_NO), F.lit(False))
