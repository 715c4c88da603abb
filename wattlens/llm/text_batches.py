"""Helpers to stream documents through Python tasks in bounded memory."""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose texts hold about ``max_bytes`` (one row at least).

    At the end, freed buffers go back to the system: the worker process
    outlives its task and would hold them through later stages.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in itertools.pairwise(edges):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


_HELD: dict = {}


def held_in_worker(key: object, make: Callable[[], object]) -> object:
    """The one large object that a worker process keeps between its tasks; another key replaces it.

    Workers outlive a stage, so tasks of a stage that needs none call
    ``free_worker`` to have the memory.
    """
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = make()
    return _HELD[key]


def free_worker() -> None:
    """Drop what earlier tasks left in this worker process."""
    _HELD.clear()


def with_text(docs: DataFrame, keep: list[str], text_column: str) -> tuple[DataFrame, str]:
    """The columns ``keep`` with the text, sent to Python once, and the text's name among them."""
    if text_column in keep:
        return docs.select(*keep), text_column
    return docs.select(*keep, F.col(text_column).alias("_text")), "_text"


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the runs ``starts[i] : starts[i] + lengths[i]``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum()), dtype=np.int64) + np.repeat(starts - before, lengths)


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each consecutive run of ``values``; an empty run sums to 0."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    end = np.cumsum(lengths)
    return total[end] - total[end - lengths]


class PieceCodes(dict):
    """Numbers the distinct pieces between the spaces of texts.

    A tokenizer whose tokens hold a space only at their start gives every
    piece the same tokens wherever it stands, so each distinct piece needs to
    be tokenized once.  ``cut`` matches the spaces at which such a piece may
    start, ``plain`` tells texts in which every space is one.
    """

    def __init__(self, cut: str, plain: Callable[[str], bool]):
        super().__init__()
        self.cut = re.compile(cut)
        self.plain = plain

    def __missing__(self, piece) -> int:
        code = self[piece] = len(self)
        return code

    def of(self, text: str) -> np.ndarray:
        """Codes of the text's pieces; the first, which no space leads, is keyed as a 1-tuple."""
        pieces = text.split(" ") if self.plain(text) else self.cut.split(text)
        pieces[0] = (pieces[0],)
        return np.fromiter(map(self.__getitem__, pieces), np.int32, len(pieces))

    def since(self, known: int) -> list:
        """The pieces numbered from ``known`` on, in order."""
        return list(itertools.islice(self, known, None))


_SPACE_AT_END = re.compile(r" (?=\s|$)")


def byte_level_pieces() -> PieceCodes:
    """Pieces for byte-level BPE, where a space joins the characters after it unless more white space follows."""
    return PieceCodes(r" (?=\S)", lambda text: _SPACE_AT_END.search(text) is None)


def with_space(piece) -> str:
    """The text of a piece, with the space that leads it."""
    return piece[0] if isinstance(piece, tuple) else " " + piece
