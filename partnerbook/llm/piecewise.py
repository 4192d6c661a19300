"""Fingerprints that stay comparable when a text is edited in places.

A hash rolls over the bytes of a text; where it ends in enough one bits, a piece ends.
Each piece is written as one character, so an edit changes the characters of the pieces
it touches and no others. How many one bits are asked for sets the piece size, which
grows with the text. A fingerprint holds its size and two signatures, one for that size
and one for twice the size, because texts of somewhat different lengths get different sizes.

Where a text repeats itself, the hash does too, and would end a piece in every repeat or
in none. So pieces have a least and a greatest length, and signatures cover such texts
as evenly as others.
"""

from __future__ import annotations

import string
import zlib
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Pieces are sized so that a text has fewer than this at their average length.
MOST_PIECES = 64
#: Signatures must share a run of this many pieces to count as alike.
COMMON_RUN = 7
_LETTERS = string.ascii_letters + string.digits + "+/"
_BASE = np.uint32(0x01000193)
_MIX = np.uint32(0x9E3779B1)


def rolling_hash(data: bytes) -> np.ndarray:
    """A 32-bit hash of each byte with the six before it."""
    single = np.frombuffer(data, np.uint8).astype(np.uint32) + np.uint32(1)
    value, power = single.copy(), _BASE
    for back in range(1, min(7, len(single))):
        value[back:] += single[:-back] * power
        power = power * _BASE
    value *= _MIX
    return value ^ (value >> np.uint32(15))


def piecewise_hash(data: bytes) -> str:
    """The fingerprint of a text: ``size:signature:signature at twice the size``.

    Equal texts have equal fingerprints; that of an empty text is ``0::``.
    """
    if not data:
        return "0::"
    with np.errstate(over="ignore"):
        values = rolling_hash(data)
    bits = max(1, (len(data) // MOST_PIECES).bit_length())
    return f"{bits}:{_signature(data, values, bits)}:{_signature(data, values, bits + 1)}"


def _ends(values: np.ndarray, bits: int) -> list[int]:
    """Where pieces end, the end of the text included.

    A piece has a quarter to four times the size. If the hash ends none in that span, the
    first of its highest values does, which is the same place in every repeat.
    """
    size = 1 << bits
    marked = np.flatnonzero((values & np.uint32(size - 1)) == size - 1).tolist()
    ends, start = [], 0
    while start < len(values):
        following = bisect_left(marked, start + size // 4)
        end = marked[following] + 1 if following < len(marked) else len(values)
        if end - start > 4 * size:
            end = start + size + int(np.argmax(values[start + size : start + 4 * size])) + 1
        ends.append(end)
        start = end
    return ends


def _signature(data: bytes, values: np.ndarray, bits: int) -> str:
    """A character for each piece.

    Equal pieces in a row take theirs from different bits of the piece's checksum, in
    turn. Otherwise texts that repeat one word would be alike whenever one character is.
    """
    letters, start, last, repeats = [], 0, None, 0
    for end in _ends(values, bits):
        checksum = zlib.crc32(data[start:end])
        repeats = (repeats + 1) % COMMON_RUN if checksum == last else 0
        letters.append(_LETTERS[checksum >> 4 * repeats & 63])
        start, last = end, checksum
    return "".join(letters)


def fingerprint(text: Column) -> Column:
    """The piecewise fingerprint of a text column; null counts as empty."""

    @F.pandas_udf("string")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([piecewise_hash(data or b"") for data in texts], dtype=object)

    return hashed(text.cast("binary"))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1, by edit distance between signatures.

    Signatures are compared where both have one for the same piece size, the better of
    the two if there are two; without a common size, or without a common run of pieces,
    the texts count as unlike. Equal fingerprints have likeness 1.
    """
    one, two = F.split(a, ":"), F.split(b, ":")
    step = one[0].cast("int") - two[0].cast("int")
    return (
        F.when(a == b, 1.0)
        .when(step == 0, F.greatest(_alike(one[1], two[1]), _alike(one[2], two[2])))
        .when(step == 1, _alike(one[1], two[2]))
        .when(step == -1, _alike(one[2], two[1]))
        .otherwise(0.0)
    )


def _alike(a: Column, b: Column) -> Column:
    longest = F.greatest(F.length(a), F.length(b))
    shortest = F.least(F.length(a), F.length(b))
    related = (shortest < COMMON_RUN) | F.arrays_overlap(_runs(a), _runs(b))
    return F.when(related & (longest > 0), 1 - F.levenshtein(a, b) / longest).otherwise(0.0)


def _runs(signature: Column) -> Column:
    last = F.greatest(F.length(signature) - COMMON_RUN + 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(signature, i, COMMON_RUN))
