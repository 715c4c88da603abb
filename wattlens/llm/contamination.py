"""Benchmark passages in training documents, found through positional inverted indexes.

Every task indexes the documents it holds: for each benchmark term, the
sorted positions at which it stands.  A benchmark window is looked up from
its rarest term: each posting proposes a place for the window, and the
postings of its other terms, rarest first, confirm or reject it.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.llm.text_batches import ragged_positions, slices
from wattlens.session import table_path

#: Words of a window; an item with fewer words is one window.
WINDOW = 13

#: Benchmark words that a task holds at a time; a larger benchmark is matched block by block.
BLOCK_WORDS = 1_000_000

#: Bytes that end a word: ASCII without digits and lower-case letters.
_BREAKS = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The text's words: runs of digits, letters a-z and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().translate(_BREAKS).split()


class Postings:
    """Positions of each term in an array of term numbers, where -1 is no term."""

    def __init__(self, terms: np.ndarray, vocabulary_size: int):
        self.span = len(terms) + 1
        at = np.flatnonzero(terms >= 0)
        self.keys = np.sort(terms[at] * self.span + at)
        self.first = np.searchsorted(self.keys, np.arange(vocabulary_size + 1) * self.span)

    def count(self, terms: np.ndarray) -> np.ndarray:
        return self.first[terms + 1] - self.first[terms]

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """The postings of each term, one list after the other."""
        return self.keys[ragged_positions(self.first[terms], self.count(terms))] % self.span

    def within(self, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each term stands somewhere from ``low`` to ``high``."""
        base = terms * self.span
        low, high = np.clip(low, 0, self.span - 1), np.clip(high, -1, self.span - 1)
        return np.searchsorted(self.keys, base + high, "right") > np.searchsorted(self.keys, base + low)


class Windows:
    """The distinct word windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[object, list[bytes]]], width: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        self.items = [item for item, _ in items]
        for i, (_, words) in enumerate(items):
            terms = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
            for start in range(max(1, len(terms) - width + 1)):
                owners.setdefault(tuple(terms[start:start + width]), set()).add(i)
        self.size = np.fromiter(map(len, owners), np.int64, len(owners))
        self.terms = np.full((len(owners), width), -1)
        for row, window in enumerate(owners):
            self.terms[row, :len(window)] = window
        self.owners = [sorted(o) for o in owners.values()]

    def find(self, terms: np.ndarray, slop: int) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """(windows, positions) of exact occurrences, and of places near which all the
        window's terms stand, each at most ``slop`` words from its place."""
        index = Postings(terms, len(self.vocabulary))
        counts = np.where(self.terms >= 0, index.count(np.maximum(self.terms, 0)), np.iinfo(np.int64).max)
        live = np.flatnonzero(counts.min(1) > 0)
        order = np.argsort(counts[live], axis=1, kind="stable")
        rarest = self.terms[live, order[:, 0]]
        window = np.repeat(np.arange(len(live)), index.count(rarest))
        start = index.positions(rarest) - order[window, 0]

        def confirm(reach: int) -> tuple[np.ndarray, np.ndarray]:
            w, s = window, start
            for nth in range(1, self.terms.shape[1]):
                place = order[w, nth]
                term = self.terms[live[w], place]
                held = (term < 0) | index.within(term, s + place - reach, s + place + reach)
                w, s = w[held], s[held]
            return live[w], s

        none = np.zeros(0, np.int64)
        return confirm(0), confirm(slop) if slop else (none, none)


def _item_blocks(items: DataFrame, id_column: str, text_column: str, words: int) -> Iterator[Windows]:
    block, size = [], 0
    for item, text in items.select(id_column, text_column).toLocalIterator():
        found = words_of(text)
        if found:
            block.append((item, found))
            size += len(found)
        if size >= words:
            yield Windows(block)
            block, size = [], 0
    yield Windows(block)


def find_passages(docs: DataFrame, items: DataFrame, keep: list[str], text_column: str = "text",
                  item_id: str = "item_id", item_text: str = "text", slop: int = 2,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Where benchmark items occur in each document.

    Returns the columns ``keep`` with ``n_words``; ``passages``, the disjoint
    word ranges (start, end) covered by exact occurrences of item windows;
    ``items``, the ids of the items that occur; and ``near_items``, those of
    which a window's words all stand within ``slop`` words of their places,
    exact occurrences included.

    Null and wordless texts have 0 words and no match, on either side.  An
    item that is listed twice counts once; an item without an id marks
    passages but is not listed.  Each document row is judged by itself.
    """
    id_type = items.schema[item_id].dataType.simpleString()
    rows = docs.select(*keep, F.col(text_column).alias("_text"), F.lit(0).cast("long").alias("n_words"), *(
        F.array().cast(t).alias(n) for n, t in (("passages", "array<struct<start:bigint,end:bigint>>"),
                                                ("items", f"array<{id_type}>"), ("near_items", f"array<{id_type}>"))))

    def match(rows: DataFrame, block: Windows, last: bool) -> DataFrame:
        columns = [c for c in rows.columns if not (last and c == "_text")]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "_text"):
                found = _match_batch(block, batch, slop)
                yield pa.RecordBatch.from_arrays([found.get(c, batch.column(c)) for c in columns], columns)

        return rows.mapInArrow(run, rows.select(*columns).schema)

    blocks = _item_blocks(items, item_id, item_text, block_words)
    block = next(blocks)
    for following in blocks:
        rows, block = match(rows, block, last=False), following
    return match(rows, block, last=True)


def _match_batch(block: Windows, batch: pa.RecordBatch, slop: int) -> dict[str, pa.Array]:
    """The batch's match columns, with what earlier blocks of items have found."""
    documents = [words_of(t) for t in batch.column("_text").to_pylist()]
    n_words = np.fromiter(map(len, documents), np.int64, len(documents))
    # Between documents lies a gap that no occurrence can span.
    size = n_words + 2 * slop + 1
    first = np.cumsum(size) - size
    terms = np.full(int(size.sum()), -1)
    for at, words in zip(first, documents, strict=True):
        terms[at:at + len(words)] = np.fromiter(map(block.vocabulary.get, words, itertools.repeat(-1)), np.int64, len(words))
    (window, start), (near_window, near_start) = block.find(terms, slop)

    change = np.zeros(len(terms) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + block.size[window], -1)
    before = batch.column("passages")
    owner = np.repeat(np.arange(len(documents)), np.diff(before.offsets.to_numpy()))
    for edge, step in (("start", 1), ("end", -1)):
        np.add.at(change, before.flatten().field(edge).to_numpy() + first[owner], step)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False)).reshape(-1, 2)
    in_doc = np.searchsorted(first, edges[:, 0], "right") - 1
    ranges = pa.StructArray.from_arrays([pa.array(edges[:, i] - first[in_doc]) for i in (0, 1)], ["start", "end"])
    offsets = np.searchsorted(in_doc, np.arange(len(documents) + 1))

    def item_lists(column: str, windows: np.ndarray, starts: np.ndarray) -> pa.Array:
        ids = [set(x) for x in batch.column(column).to_pylist()]
        doc = np.searchsorted(first, starts + slop, "right") - 1
        for d, w in np.unique(np.stack([doc, windows], 1), axis=0).tolist():
            ids[d].update(block.items[i] for i in block.owners[w] if block.items[i] is not None)
        return pa.array([sorted(x) for x in ids], batch.column(column).type)

    return {"n_words": pa.array(n_words), "passages": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ranges),
            "items": item_lists("items", window, start),
            "near_items": item_lists("near_items", near_window, near_start)}


def contamination(found: DataFrame) -> DataFrame:
    """Adds the words hit and the verdict: at least one word in twenty lies in a benchmark passage."""
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return found.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and a checksum of the items that occur in it."""
    docs, items = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark"))
    names = F.array_sort(F.col("items").cast("array<string>"))
    return contamination(find_passages(docs, items, ["doc_id"])).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"))
