"""SimHash fingerprints and the groups of documents whose fingerprints nearly agree.

Two fingerprints are linked if they differ in at most ``MAX_BITS`` bits. Candidates come
from a pigeonring: the fingerprint is cut into segments that lie on a ring, and for any
linked pair some segment exists from which every run of consecutive segments differs in
no more than its proportional share of the bits allowed. The first segment of that run
must then agree exactly, which makes it a join key; the longer runs prune the pairs that
meet there before all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerbook.llm.components import connected_components, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: First bit and width of each segment; one more segment than bits allowed to differ.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: Fingerprints that share a segment's value are compared in pairs up to this many;
#: larger buckets are linked through shared neighbours instead, also exactly.
PAIR_BUCKET = 64
_CHUNK = 1 << 16


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text as a signed integer; 0 if it has no words.

    Words are runs without ASCII white space, with A-Z in lower case. A text with fewer
    words than a shingle is one shingle.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(width)))
    ones = np.zeros(64, np.int64)
    total = len(words) - width + 1
    for _ in range(0, total, _CHUNK):
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(shingle), HASH_SEED)
            for _, shingle in zip(range(_CHUNK), shingles)
        ]
        octets = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of each text, as a long."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([simhash(t, shingle_words) for t in batch], dtype="int64")

    return hashed(text.cast("binary"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of every document: (doc_id, fingerprint, component_id).

    ``docs`` needs ``doc_id`` and ``text``. ``component_id`` is the smallest id that a
    document reaches over links, itself included; it is null where no member has an id.
    Texts without words, null ones too, share fingerprint 0. Repeated rows give repeated
    rows. An empty table gives no rows.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")), "simhash")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(nodes.select("fingerprint")))
    rooted = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.select("fingerprint", "root").join(names, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``MAX_BITS`` of each other.

    In small buckets every linked pair is found by the pigeonring test. In a large one,
    each member also stands for the fingerprints that differ from it in one bit; two
    members are linked exactly if they meet in such a neighbour, and all that meet there
    are linked to the smallest. That needs a row for each bit rather than for each pair.
    """
    members = prints.select(
        "fingerprint",
        F.posexplode(F.array(*[_segment(F.col("fingerprint"), i) for i in range(3)])).alias("segment", "value"),
    )
    large = (
        members.groupBy("segment", "value").count().where(F.col("count") > PAIR_BUCKET).drop("count")
    )
    small = members.join(large, ["segment", "value"], "left_anti")
    other = small.withColumnRenamed("fingerprint", "other")
    pairs = small.join(other, ["segment", "value"]).where(
        (F.col("fingerprint") < F.col("other"))
        & _ring_passes(F.col("fingerprint").bitwiseXOR(F.col("other")), F.col("segment"))
    )
    crowded = members.join(large, ["segment", "value"], "left_semi").select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << bit)) for bit in range(64)])
    meetings = crowded.select(
        "fingerprint",
        F.explode(F.transform(flips, lambda flip: F.col("fingerprint").bitwiseXOR(flip))).alias("neighbour"),
    )
    firsts = meetings.groupBy("neighbour").agg(
        F.min("fingerprint").alias("a"), F.max("fingerprint").alias("last")
    )
    shared = firsts.where("a != last").select("neighbour", "a")
    stars = meetings.join(shared, "neighbour").where("a != fingerprint")
    return pairs.select(F.col("fingerprint").alias("a"), F.col("other").alias("b")).union(
        stars.select("a", F.col("fingerprint").alias("b"))
    )


def _segment(value: Column, i: int) -> Column:
    start, width = SEGMENTS[i]
    return F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << width) - 1))


def _ring_passes(difference: Column, first: Column) -> Column:
    """Whether each run from segment ``first`` stays within its share of the bits allowed."""
    bits = [F.bit_count(_segment(difference, i)) for i in range(3)]
    after = F.when(first == 0, bits[1]).when(first == 1, bits[2]).otherwise(bits[0])
    return (3 * after <= 2 * MAX_BITS) & (F.bit_count(difference) <= MAX_BITS)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Of rows that repeat an id, one stays. Rows without an id all stay, since nothing
    tells them apart. Columns are those of ``docs``.
    """
    groups = near_duplicates(docs)
    kept = groups.where("doc_id = component_id").groupBy("doc_id").count()
    kept = stored(kept, "kept")
    once = docs.join(kept.where("count = 1"), "doc_id", "left_semi")
    repeated = docs.join(kept.where("count > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.union(repeated).union(docs.where("doc_id IS NULL"))
