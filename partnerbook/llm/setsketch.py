"""Groups of documents that share most of their word shingles, found with set sketches.

A sketch keeps, for each of its registers, the smallest of random arrival times that the
set's elements send there, as a truncated power of a base. Sketches of parts merge by
taking the larger register. Sets are compared where a band of registers agrees; how many
registers are larger, smaller and equal then gives the likelihood of every similarity, and
pairs that may be similar enough are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from partnerbook.llm.components import connected_components, stored

SHINGLE_WORDS = 3
#: Share of all shingles of two documents that both must hold.
SIMILARITY = Fraction(85, 100)
REGISTERS = 256
#: Ratio between the arrival times of neighbouring register values.
BASE = 1.02
#: Later arrivals count as this one; one register in a billion of a single-element set is.
LATEST = 20.0
#: At the similarity asked for, all bands of a pair differ once in a million pairs.
BANDS, BAND_REGISTERS = 36, 7
#: A pair is given up if its best similarity is e^18 times likelier than any one asked for.
LOG_ODDS = 18.0
#: Sets that each set is first compared with in full.
NEAREST = 4
#: Where more sets than this meet, their full sets are looked at before any are paired. Shingles
#: that no more sets than this have are rare.
CROWD = 64
#: Shingles whose arrivals are drawn at a time.
PORTION = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number turned into a random-looking one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a UTF-8 text.

    Words are runs without ASCII white space, with A-Z in lower case. A text with fewer
    words than a shingle is one shingle; one without words has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    width = min(width, len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        shingles = _mixed(shingles * _STEP + hashes[i : i + len(shingles)])
    return np.unique(shingles)


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of each set, one row a set; an empty set has zeros.

    Every element sends arrivals at rate ``REGISTERS`` to registers drawn at random, so
    each register's first arrival is exponential and independent of the others. Only
    elements that can still come first somewhere go on.
    """
    first = np.full((len(sets), REGISTERS), LATEST)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    state = np.concatenate([*sets, np.zeros(0, np.uint64)])
    time, turn = np.zeros(len(state)), 0
    while len(state):
        state = _mixed(state + _STEP)
        time -= np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / REGISTERS
        np.minimum.at(first.reshape(-1), owner * REGISTERS + (state & np.uint64(REGISTERS - 1)).astype(np.int64), time)
        if turn < 8 or turn % 16 == 0:
            last = first.max(axis=1)
        live = time < last[owner]
        state, time, owner, turn = state[live], time[live], owner[live], turn + 1
    return np.floor(np.log(LATEST / first) / np.log(BASE)).clip(0, (1 << 16) - 1).astype(">u2")


def _portions(texts: pd.Series) -> Iterator[list[np.ndarray]]:
    sets, size = [], 0
    for text in texts:
        sets.append(shingle_set(text))
        size += len(sets[-1])
        if size >= PORTION:
            yield sets
            sets, size = [], 0
    yield sets


def sketched(text: Column) -> Column:
    """(node, n, registers) of each text: its set's hash, size and sketch."""

    @F.pandas_udf("node long, n long, registers binary")
    def columns(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (xxhash.xxh3_64_intdigest(own.tobytes()), len(own), row.tobytes())
                for sets in _portions(batch)
                for own, row in zip(sets, sketch(sets))
            ]
            nodes, sizes, registers = zip(*rows) if rows else ((), (), ())
            yield pd.DataFrame(
                {"node": np.array(nodes, np.uint64).view(np.int64), "n": np.array(sizes, np.int64), "registers": list(registers)}
            )

    return columns(text.cast("binary"))


def similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The likeliest similarity of each pair of sketches; NaN if ``SIMILARITY`` is out of the question.

    ``a`` and ``b`` hold a row of registers for each pair, ``n_a`` and ``n_b`` the sizes
    of the sets, which bound the similarity.
    """
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    share_a, share_b = n_a / (n_a + n_b), n_b / (n_a + n_b)
    most = np.minimum(n_a, n_b) / np.maximum(n_a, n_b)
    asked = float(SIMILARITY)

    def likelihood(j: np.ndarray) -> np.ndarray:
        differ = lambda share, other: -np.log1p(-np.clip(share - other * j, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
        up, down = differ(share_a, share_b), differ(share_b, share_a)
        counted = lambda n, p: n * np.log(np.maximum(p, 1e-12))
        return counted(above, up) + counted(below, down) + counted(REGISTERS - above - below, 1 - up - down)

    grid = np.linspace(0, 1, 65)[:, None]
    anywhere = np.stack([likelihood(g * most) for g in grid])
    enough = np.stack([likelihood(asked + g * np.maximum(most - asked, 0)) for g in grid[::8]]).max(axis=0)
    best = grid[anywhere.argmax(axis=0), 0] * most
    return np.where(enough >= anywhere.max(axis=0) - LOG_ODDS, best, np.nan)


@F.pandas_udf(DoubleType())
def _estimate(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
    rows = lambda column: np.frombuffer(b"".join(column), ">u2").reshape(-1, REGISTERS)
    return pd.Series(similarity(rows(a), rows(b), n_a.to_numpy(float), n_b.to_numpy(float)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of every document: (doc_id, n_shingles, component_id).

    ``docs`` needs ``doc_id`` and ``text``. Documents are linked if their sets of shingles
    have ``SIMILARITY`` or more in common; ``component_id`` is the smallest id that a
    document reaches over links, itself included, and null where no member has an id.
    Texts without words, null ones too, are linked with nothing. Repeated rows give
    repeated rows. An empty table gives no rows.

    Equal sets count as one. In each place where sets meet, all others are first compared
    with one only; then sets that are still apart from the largest group there are compared
    with all that they met, so no link between groups is lost and members of one group
    are not compared with each other.
    """
    known = docs.select("doc_id", sketched(F.col("text")).alias("sketch"), F.xxhash64("text").alias("text_key"))
    known = stored(known.select("doc_id", "text_key", "sketch.*"), "sketches")
    nodes = (
        known.where("n > 0")
        .groupBy("node")
        .agg(F.min("n").alias("n"), F.min("registers").alias("registers"), F.min(F.struct("text_key", "doc_id")).alias("row"))
    )
    nodes = stored(nodes, "sets")
    places = _places(nodes)
    links = stored(_confirmed(_nearest(_stars(places), nodes), nodes, docs), "links")
    roots = connected_components(links)
    rest = _confirmed(_likely(_apart(places, roots, nodes, docs), nodes), nodes, docs)
    roots = connected_components(links.union(rest))
    ids = known.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    rooted = ids.join(roots, "node", "left").select("node", "first_id", F.coalesce("root", "node").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(names, "root").select("node", "component_id")
    named = known.join(groups, "node", "left")
    return named.select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def _places(nodes: DataFrame) -> DataFrame:
    """(place, crowd, node, n, weight): where each set meets others, for every band of registers.

    ``crowd`` is the number of sets there, ``weight`` how many a set meets in all places.
    """
    width = 2 * BAND_REGISTERS
    bands = [F.xxhash64(F.lit(i), F.substring("registers", 1 + i * width, width)) for i in range(BANDS)]
    places = nodes.select("node", "n", F.explode(F.array(*bands)).alias("place"))
    met = places.groupBy("place").agg(F.count("*").alias("crowd")).where("crowd > 1")
    places = stored(places.join(met, "place"), "places")
    return places.join(places.groupBy("node").agg(F.sum("crowd").alias("weight")), "node")


def _can_match(shared: str, other_shared: str, n: str, m: str) -> Column:
    """Whether sets of sizes ``n`` and ``m`` are similar enough if they have all in common that they share with any."""
    part, whole = SIMILARITY.numerator, SIMILARITY.denominator
    return F.least(shared, other_shared) * (part + whole) >= (F.col(n) + F.col(m)) * part


def _stars(places: DataFrame) -> DataFrame:
    """(a, b): each set with the one that meets most others, in every place where it is.

    Of the copies of a text, the text itself is the likeliest to be that one.
    """
    first = F.max(F.struct("weight", F.col("node").alias("b"), F.col("n").alias("m")))
    centres = places.groupBy("place").agg(first.alias("centre")).select("place", "centre.b", "centre.m")
    pairs = places.join(centres, "place").where((F.col("node") != F.col("b")) & _can_match("n", "m", "n", "m"))
    return pairs.select(F.col("node").alias("a"), "b").distinct()


def _apart(places: DataFrame, roots: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """(a, b): sets that met but are in different groups, each outside a place's largest one with all others.

    In crowded places, sets that share a shingle which few sets have are paired by it. All
    others have only frequent shingles in common, which limits how similar they can be. That
    settles heavily changed copies without comparing each with all.
    """
    placed = places.join(roots, "node", "left").select("place", "crowd", "node", "n", F.coalesce("root", "node").alias("root"))
    mixed = placed.groupBy("place").agg(
        F.mode("root", True).alias("main"), F.min("root").alias("r"), F.max("root").alias("s"), F.min("n").alias("least_n")
    )
    placed = stored(placed.join(mixed.where("r != s").select("place", "main", "least_n"), "place"), "mixed")
    crowded = placed.where(F.col("crowd") > CROWD).select("node").distinct()
    rare, pairs = _rare_shingles(stored(_full_sets(crowded, nodes, docs), "crowded"))
    placed = placed.join(rare, "node", "left").withColumn("shared", F.col("n") - F.coalesce("rare", F.lit(0)))
    placed = placed.where(_can_match("shared", "shared", "n", "least_n"))
    few = placed.where("root != main").select(
        "place", F.col("node").alias("b"), F.col("n").alias("m"), F.col("root").alias("other"), F.col("shared").alias("other_shared")
    )
    met = placed.join(few, "place").where((F.col("root") != F.col("other")) & _can_match("shared", "other_shared", "n", "m"))
    return met.select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).union(pairs).distinct()


def _rare_shingles(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(node, rare): how many shingles of a set few others have; and (a, b): the sets that share such a shingle."""
    shingles = sets.select(F.col("of").alias("node"), "n", F.explode("shingles").alias("shingle"))
    few = shingles.groupBy("shingle").agg(F.count("*").alias("sets")).where(F.col("sets") <= CROWD)
    rare = shingles.join(few, "shingle")
    other = rare.select("shingle", F.col("node").alias("b"), F.col("n").alias("m"))
    pairs = rare.where("sets > 1").join(other, "shingle").where((F.col("node") < F.col("b")) & _can_match("n", "m", "n", "m"))
    return rare.groupBy("node").agg(F.count("*").alias("rare")), pairs.select(F.col("node").alias("a"), "b").distinct()


def _likely(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(a, b, near): the pairs that may be similar enough by their sketches, and how similar."""
    of = lambda name: nodes.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("registers").alias(f"r_{name}"))
    both = pairs.join(of("a"), "a").join(of("b"), "b")
    return both.select("a", "b", _estimate("r_a", "r_b", "n_a", "n_b").alias("near")).where("near IS NOT NULL AND NOT isnan(near)")


def _nearest(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Of each set's likely pairs (one for each band at most) those with the most similar sets."""
    near = F.sort_array(F.collect_list(F.struct("near", "b")), asc=False)
    likely = _likely(pairs, nodes).groupBy("a").agg(F.slice(near, 1, NEAREST).alias("near"))
    return likely.select("a", F.explode("near.b").alias("b"))


def _full_sets(wanted: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """(of, n, shingles): the shingles of the ``wanted`` sets, made anew from one text of each."""
    rows = nodes.join(wanted, "node").select(F.col("node").alias("of"), "n", "row.text_key", F.col("row.doc_id").alias("row_id"))

    @F.pandas_udf("array<long>")
    def full_set(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(text).view(np.int64) for text in texts])

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    texts = texts.join(rows, (texts["text_key"] == rows["text_key"]) & texts["doc_id"].eqNullSafe(rows["row_id"]))
    return texts.select("of", "n", full_set(F.col("text").cast("binary")).alias("shingles")).dropDuplicates(["of"])


def _confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """(a, b): the pairs whose full sets are similar enough."""
    pairs = stored(pairs.select("a", "b"), "candidates")
    sets = _full_sets(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), nodes, docs)
    own = sets.select(F.col("of").alias("a"), F.col("shingles").alias("own"))
    other = sets.select(F.col("of").alias("b"), F.col("shingles").alias("other"))
    common = F.size(F.array_intersect("own", "other"))
    either = F.size("own") + F.size("other") - common
    enough = common * SIMILARITY.denominator >= either * SIMILARITY.numerator
    return pairs.join(own, "a").join(other, "b").where(enough).select("a", "b")
