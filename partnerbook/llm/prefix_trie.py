"""The tree of shared beginnings of conversations, with what sharing them saves.

Each task builds a z-fast trie over its conversations: only places where conversations
part or end are nodes, each found by the hash of one beginning on its edge, its handle. A
search over handles halves the range of depths in which a conversation leaves the trie.
Full or finished tries are written out with every edge expanded into single turns, and
equal beginnings of different tries are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from partnerbook.llm.components import stored

#: Turns of all paths in a trie after which a task writes it out and starts anew.
TRIE_TURNS = 1 << 18
#: Conversation ids that are joined into one text before hashing.
IDS_PER_PIECE = 1024
ROOT = b""


@dataclass(slots=True, eq=False)
class Node:
    """A place where conversations part or end, with the edge that leads to it.

    ``path`` holds the hashes of all beginnings up to ``depth``; the edge covers the
    depths after ``top``. ``first`` and ``sums`` describe what was inserted right here.
    """

    path: list[bytes]
    top: int
    depth: int
    parent: Node | None
    first: int | None
    sums: np.ndarray

    def handle(self) -> bytes:
        return self.path[fattest(self.top, self.depth)]


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that the largest power of two divides."""
    return high & -1 << ((low ^ high).bit_length() - 1)


class ZFastTrie:
    """A compacted trie over paths of beginnings; ``width`` numbers are added up along each."""

    def __init__(self, width: int):
        self.width = width
        self.root = Node([ROOT], 0, 0, None, None, np.zeros(width, np.int64))
        self.handles: dict[bytes, Node] = {}
        #: Nodes by the first beginning on their edge.
        self.edges: dict[bytes, Node] = {}
        self.turns = 0

    def exit_node(self, path: list[bytes]) -> Node:
        """The node on whose edge ``path`` ends or leaves the trie."""
        low, high, node = 0, len(path) - 1, self.root
        while low < high:
            middle = fattest(low, high)
            hit = self.handles.get(path[middle])
            if hit:
                node, low = hit, hit.depth
            else:
                high = middle - 1
        if node.depth + 1 < len(path) and path[node.depth] == node.path[node.depth]:
            return self.edges.get(path[node.depth + 1], node)
        return node

    def insert(self, batch: Iterator[tuple[list[bytes], int | None, tuple[int, ...]]]) -> None:
        """Add paths, each with an id and its numbers."""
        for path, own_id, numbers in batch:
            node = self.exit_node(path)
            shared = min(node.depth, len(path) - 1)
            while path[shared] != node.path[shared]:
                shared -= 1
            if shared < node.depth:
                node = self._split(node, shared)
            if shared < len(path) - 1:
                node = self._attach(Node(path, shared, len(path) - 1, node, None, np.zeros(self.width, np.int64)))
                self.turns += len(path)
            node.first = own_id if node.first is None else min(node.first, own_id)
            node.sums += numbers

    def _split(self, node: Node, depth: int) -> Node:
        del self.handles[node.handle()]
        upper = self._attach(Node(node.path, node.top, depth, node.parent, None, np.zeros(self.width, np.int64)))
        node.top, node.parent = depth, upper
        self._attach(node)
        return upper

    def _attach(self, node: Node) -> Node:
        self.handles[node.handle()] = node
        self.edges[node.path[node.top + 1]] = node
        return node

    def beginnings(self) -> Iterator[tuple]:
        """(beginning, depth, beginning before, smallest id, *sums) for each turn on each edge."""
        for node in sorted(self.edges.values(), key=lambda n: -n.depth):
            node.parent.sums += node.sums
            node.parent.first = node.first if node.parent.first is None else min(node.first, node.parent.first)
            for depth in range(node.top + 1, node.depth + 1):
                yield node.path[depth], depth, node.path[depth - 1], node.first, *node.sums.tolist()
        if self.root.first is not None:
            yield ROOT, 0, None, self.root.first, *self.root.sums.tolist()


def path_of(turns: list[bytes]) -> list[bytes]:
    """Hashes of all beginnings of a conversation, the empty one included."""
    path = [ROOT]
    for turn in turns:
        path.append(hashlib.md5(path[-1] + turn).digest())
    return path


def _shared(conversations: DataFrame, *sums: str) -> DataFrame:
    """Every beginning of ``conversations`` (conv_id, turns, upto, and ``sums``), with sums over those that have it.

    Only the first ``upto`` turns count. Returns (beginning, depth, before, conv_id and ``sums``).
    """
    names = ["beginning", "depth", "before", "conv_id", *sums]
    totals = ", ".join(f"{name} long" for name in sums)

    def tries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = ZFastTrie(len(sums))
        for batch in batches:
            rows = zip(batch["turns"], batch["upto"], batch["conv_id"], *[batch[name] for name in sums])
            trie.insert((path_of(turns[:upto]), conv_id, numbers) for turns, upto, conv_id, *numbers in rows)
            if trie.turns >= TRIE_TURNS:
                yield pd.DataFrame(trie.beginnings(), columns=names)
                trie = ZFastTrie(len(sums))
        yield pd.DataFrame(trie.beginnings(), columns=names)

    rows = conversations.select("conv_id", "turns", "upto", *sums)
    found = rows.mapInPandas(tries, f"beginning binary, depth long, before binary, conv_id long, {totals}")
    added = [F.sum(name).alias(name) for name in sums]
    return found.groupBy("beginning", "depth", "before").agg(F.min("conv_id").alias("conv_id"), *added)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of the conversations, from the empty one on.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. Turns are put in order by
    ``turn``, null first, those with equal numbers by a hash; null roles and texts count as
    empty, and repeated rows as repeated turns. Turns without a conversation take no part.
    ``conversations`` (conv_id) may name more conversations, which have no turns. Without
    any conversation there are no rows.

    Returns ``conv_id`` (the smallest with that beginning), ``depth`` (turns),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (beginnings at or below
    it that none continues), ``saved_chars`` (characters at or below it that need not be
    stored again) and ``ends_sha256`` (of the ids of conversations that end there, in
    order). Only hashes of turns are brought together, 20 bytes for each turn of a
    conversation.
    """
    told = _conversations(turns, conversations)
    nodes = stored(_shared(told.withColumns({"upto": F.size("turns"), "n_convs": F.lit(1)}), "n_convs"), "shared")
    children = nodes.groupBy(F.col("before").alias("beginning")).agg(F.count("*").alias("n_children"))
    lengths = told.select("conv_id", F.posexplode("chars").alias("place", "chars")).withColumn("depth", F.col("place") + 1)
    nodes = stored(
        nodes.join(children, "beginning", "left")
        .join(lengths.drop("place"), ["conv_id", "depth"], "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
        .withColumn("saved", (F.col("n_convs") - 1) * F.coalesce("chars", F.lit(0)).cast("long")),
        "beginnings",
    )
    # From some depth on a conversation has the smallest id of all that share its beginning.
    # What it has from there counts for all shorter beginnings of the same conversation.
    chains = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.sum("saved").alias("below"), F.count_if(F.col("n_children") == 0).alias("leaves")
    )
    hanging = chains.where("top > 0").join(told.select("conv_id", "turns"), "conv_id")
    hanging = hanging.withColumn("upto", (F.col("top") - 1).cast("int"))
    sums = _shared(hanging, "leaves", "below").select("beginning", "leaves", "below")
    deeper = W.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(W.unboundedPreceding, 0)
    own = {"own_saved": F.sum("saved").over(deeper), "own_leaves": F.sum((F.col("n_children") == 0).cast("long")).over(deeper)}
    parents = nodes.where("n_children > 0").select(F.col("beginning").alias("before"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.withColumns(own).join(sums, "beginning", "left").join(_ends(told), "beginning", "left")
    return whole.join(parents, "before", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        (F.col("own_leaves") + F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
        (F.col("own_saved") + F.coalesce("below", F.lit(0))).alias("saved_chars"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, turns, chars, ending): the hash and length of each turn, and the hash of all."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = F.unhex(F.md5(F.concat_ws("|", F.length(role).cast("string"), role, text)))
    said = F.struct("turn", hashed.alias("hash"), F.char_length(text).alias("chars"))
    told = turns.select("conv_id", said.alias("said"))
    if conversations is not None:
        # One grouping serves both: collecting leaves out the missing turns of these rows.
        told = told.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    told = told.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("told"))
    told = told.select("conv_id", F.col("told.hash").alias("turns"), F.col("told.chars").alias("chars"))

    @F.pandas_udf("binary")
    def ending(batch: pd.Series) -> pd.Series:
        return pd.Series([path_of(turns)[-1] for turns in batch], dtype=object)

    return stored(told.withColumn("ending", ending("turns")), "conversations")


def _ends(told: DataFrame) -> DataFrame:
    """(beginning, ends_sha256): the hash of all ids of conversations that end there.

    Ids are joined into pieces first. The pieces of a beginning pass one task in order,
    which keeps only the state of the hash.
    """
    piece: Column = F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = told.groupBy(F.col("ending").alias("beginning"), piece).agg(ids.alias("ids"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for beginning, ids in zip(batch["beginning"], batch["ids"]):
                if beginning == current:
                    state.update(f",{ids}".encode())
                    continue
                if state:
                    done.append((current, state.hexdigest()))
                current, state = beginning, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["beginning", "ends_sha256"])
        if state:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["beginning", "ends_sha256"])

    ordered = pieces.repartition("beginning").sortWithinPartitions("beginning", "piece")
    return ordered.mapInPandas(hashed, "beginning binary, ends_sha256 string")
