"""Find passages of benchmark items in a corpus.

An item's windows of ten words are searched as phrases in an index of the documents. The
index covers every stretch of words that could hold a window: words that no item has
cannot be part of one, so they end a stretch. Windows that overlap in a document become
one removal span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerbook.llm.columns import ROW, packed, unpacked
from partnerbook.llm.components import stored
from partnerbook.llm.fm_index import FMIndex

WINDOW_WORDS = 10
#: Bytes of item text whose windows are held in memory at a time, about; more are searched
#: in further passes. An item has fewer windows than bytes.
ITEM_BYTES_PER_PASS = 4 << 20
#: Bytes of text that one index covers, about; a longer document has an index of its own.
SHARD_BYTES = 8 << 20

#: Letters in lower case, digits and all bytes of other scripts stay; the rest separates words.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of letters, digits and characters beyond ASCII."""
    return text.translate(_WORD_BYTES).split() if text else []


class Phrases:
    """The windows of a set of items, each once, as rows of word numbers."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int = WINDOW_WORDS) -> None:
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str | None]] = {}
        for name, text in items:
            codes = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for start in range(max(1, len(codes) - window + 1) if codes else 0):
                owners.setdefault(tuple(codes[start : start + window]), set()).add(name)
        self.items = [sorted(n for n in names if n is not None) for names in owners.values()]
        self.lengths = np.array([len(phrase) for phrase in owners], np.int64)
        self.rows = np.full((len(owners), window), -1, np.int64)
        for row, phrase in zip(self.rows, owners):
            row[window - len(phrase) :] = phrase

    def search(self, documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All occurrences as (first word, phrase), counted over the documents laid end to end
        with one separator after each, and where each document starts."""
        lengths = np.array([len(d) + 1 for d in documents], np.int64)
        codes = np.zeros(lengths.sum(), np.int64)
        starts = np.cumsum(lengths) - lengths
        for start, words in zip(starts, documents):
            codes[start : start + len(words)] = np.fromiter(
                map(self.vocabulary.get, words, repeat(0)), np.int64, len(words)
            )
        none = np.empty(0, np.int64)
        if not len(self.lengths):
            return none, none, starts
        origin = _stretches(codes, int(self.lengths.min()))
        if not len(origin):
            return none, none, starts
        index = FMIndex(codes[origin])
        low, high = index.search(self.rows)
        counts = high - low
        phrase = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts)
        return origin[index.locate(low[phrase] + within)], phrase, starts


def _stretches(codes: np.ndarray, least: int) -> np.ndarray:
    """Indices of runs of known words with at least ``least`` words, and of the gap after each."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], codes > 0, [False]])))
    first, after = edges[::2], edges[1::2]
    long = after - first >= least
    change = np.zeros(len(codes) + 2, np.int64)
    np.add.at(change, first[long], 1)
    np.add.at(change, after[long] + 1, -1)
    return np.flatnonzero(np.cumsum(change)[: len(codes)])


def _marker(phrases: Phrases) -> Column:
    """A function of binary text and of earlier findings: words, hits, spans and items."""

    def mark(rows: list[tuple]) -> pd.DataFrame:
        documents = [words_of(text) for text, *_ in rows]
        at, phrase, starts = phrases.search(documents)
        document = np.searchsorted(starts, at, "right") - 1
        order = np.argsort(document, kind="stable")
        bounds = np.searchsorted(document[order], np.arange(len(rows) + 1))
        found = []
        for i, (text, firsts, afters, items) in enumerate(rows):
            mine = order[bounds[i] : bounds[i + 1]]
            first = at[mine] - starts[i]
            after = first + phrases.lengths[phrase[mine]]
            names = {name for p in set(phrase[mine].tolist()) for name in phrases.items[p]}
            if firsts is not None:
                first, after = np.append(first, firsts), np.append(after, afters)
                names.update(items)
            found.append((len(documents[i]), *_merged(text, len(documents[i]), first, after), sorted(names)))
        return pd.DataFrame(found, columns=["n_words", "n_hit", "firsts", "afters", "starts", "ends", "items"])

    @F.pandas_udf(
        "n_words long, n_hit long, firsts array<int>, afters array<int>,"
        " starts array<int>, ends array<int>, items array<string>"
    )
    def marked(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            parts, shard, held = [], [], 0
            for row in zip(*columns):
                size = len(row[0] or b"")
                if shard and held + size > SHARD_BYTES:
                    parts.append(mark(shard))
                    shard, held = [], 0
                shard.append(row)
                held += size
            yield pd.concat([*parts, mark(shard)], ignore_index=True)

    return marked


def _merged(text: bytes | None, n_words: int, first: np.ndarray, after: np.ndarray) -> tuple:
    """Words hit, merged spans in words, and the same in characters."""
    if not len(first):
        return 0, [], [], [], []
    change = np.bincount(first, minlength=n_words + 1) - np.bincount(after, minlength=n_words + 1)
    hit = np.cumsum(change) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit])))
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_WORD_BYTES))]
    starts = [len(text[: places[e][0]].decode("utf-8", "replace")) for e in edges[::2]]
    ends = [len(text[: places[e - 1][1]].decode("utf-8", "replace")) for e in edges[1::2]]
    return int(hit.sum()), edges[::2].tolist(), edges[1::2].tolist(), starts, ends


def mark_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``found``: words, words hit, removal spans and items of each document.

    ``docs`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``. ``found`` has
    ``n_words``, ``n_hit``, the merged spans to remove as word numbers (``firsts``,
    ``afters``) and as character offsets (``starts``, ``ends``), and ``items`` (ids as
    text, sorted). An item with fewer words than a window is one window; an item without
    words is never found, nor is anything in a null or empty text. Items without an id
    count as hits but are not listed; an id that items share is listed once. A column
    named ``found`` is replaced. Items are held in memory a part at a time, bounded by
    their text, so there may be any number of them.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // ITEM_BYTES_PER_PASS))
    part = F.pmod(F.xxhash64("text"), F.lit(passes))
    text = F.col("text").cast("binary")
    marked = docs.select(*[name for name in docs.columns if name != "found"])
    for i in range(passes):
        rows = benchmark.where(part == i).select(F.col("item_id").cast("string"), text)
        marker = _marker(Phrases([(name, bytes(item) if item else None) for name, item in rows.collect()]))
        if i:
            marked = stored(marked, "found")
            earlier = [F.col("found")[name] for name in ("firsts", "afters", "items")]
        else:
            earlier = [F.lit(None).cast(kind) for kind in ("array<int>", "array<int>", "array<string>")]
        marked = marked.withColumn("found", marker(text, *earlier))
    return marked


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of any item; columns as in ``docs``."""
    rows = packed(docs).select(ROW, F.col(ROW)["text"].alias("text"))
    return unpacked(mark_contamination(rows, benchmark).where(F.col("found")["n_hit"] == 0))
