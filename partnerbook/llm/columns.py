"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "row"


def packed(df: DataFrame) -> DataFrame:
    """The whole row as one struct column ``row``.

    An operator adds its own columns beside it, so that none of its names can clash
    with a column of the caller's table.
    """
    return df.select(F.struct("*").alias(ROW))


def unpacked(df: DataFrame, *added: str) -> DataFrame:
    """The caller's columns again, then ``added``; an added name replaces an old one."""
    fields = df.schema[ROW].dataType.fieldNames()
    kept = [F.col(ROW)[name].alias(name) for name in fields if name not in added]
    return df.select(*kept, *added)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends only on ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def remainder(column: Column, divisor: int) -> Column:
    """The CRC-32 of the value written as text, modulo ``divisor``: a stable split of rows."""
    return F.crc32(column.cast("string")) % divisor


def word_count(text: Column) -> Column:
    """How many runs of characters other than ASCII white space ``text`` has; null has none.

    A word starts where a character follows white space or the start of the text, so
    shortening each word to one character and dropping the gaps leaves one per word.
    """
    marked = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(F.translate(marked, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("long")
