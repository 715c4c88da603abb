"""Fill-in-the-middle training text: part of the documents with their middle moved to the end.

A document is cut into a prefix, a middle and a suffix between words.  A
sentinel goes in front of each part, and neighbouring parts change places
inside the same buffer, as a rotation made of three reversals.  The inverse
rotations give the exact text back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattlens.llm.text_batches import slices
from wattlens.session import table_path

#: Bytes that a reversal exchanges at a time.
BLOCK = 1 << 16

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass(frozen=True)
class Sentinels:
    """The marks before the parts. Their ends must not be the start of another, so that each is found where it was put."""

    prefix: bytes = b"<P>"
    suffix: bytes = b"<S>"
    middle: bytes = b"<M>"

    def any_in(self, text: bytes) -> bool:
        return self.prefix in text or self.suffix in text or self.middle in text


MARKS = Sentinels()


def reverse(data: np.ndarray, start: int, end: int) -> None:
    """Reverse ``data[start:end]`` in place, with a copy of one block at most."""
    while end - start > 1:
        size = min(BLOCK, (end - start) // 2)
        left = data[start:start + size].copy()
        data[start:start + size] = data[end - size:end][::-1]
        data[end - size:end] = left[::-1]
        start, end = start + size, end - size


def rotate(text: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange ``text[start:cut]`` and ``text[cut:end]`` in place."""
    data = np.frombuffer(text, np.uint8)
    reverse(data, start, cut)
    reverse(data, cut, end)
    reverse(data, start, end)


def word_ends(text: bytes) -> np.ndarray:
    """Where each word ends, with the white space before it; white space at the end of the text is a word too."""
    white = _WHITE[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(~white[:-1] & white[1:]) + 1
    return np.append(ends, len(text)) if text else ends


def move_middle(text: bytes, start: int, end: int, form: str, marks: Sentinels = MARKS) -> bytearray:
    """The text with ``text[start:end]`` at its end, in form ``psm`` (prefix, suffix, middle) or ``spm``."""
    out = bytearray(text)
    out[end:end] = marks.suffix
    out[start:start] = marks.middle
    out[:0] = marks.prefix
    middle = start + len(marks.prefix)
    suffix = end + len(marks.prefix) + len(marks.middle)
    if form == "spm":
        rotate(out, 0, suffix, len(out))
    else:
        rotate(out, middle, suffix, len(out))
    return out


def restore(output: bytes, form: str, marks: Sentinels = MARKS) -> bytes:
    """The text that ``move_middle`` was given; a ``plain`` one is returned as it is."""
    if form == "plain":
        return output
    out = bytearray(output)
    if form == "spm":
        rotate(out, 0, out.index(marks.prefix), len(out))
    else:
        suffix = out.index(marks.suffix)
        rotate(out, suffix, out.index(marks.middle), len(out))
    for mark in (marks.suffix, marks.middle, marks.prefix):
        at = out.index(mark)
        del out[at:at + len(mark)]
    return bytes(out)


def _characters(text: bytes) -> int:
    """Code points of UTF-8 text: its bytes that continue none."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def fill_in_middle(docs: DataFrame, keep: list[str], id_column: str = "doc_id", text_column: str = "text", seed: int = 42,
                   percent: int = 50, spm_percent: int = 80, marks: Sentinels = MARKS) -> DataFrame:
    """The columns ``keep`` with ``n`` (words), ``form``, ``output``, ``prefix_chars`` and ``middle_chars``.

    ``percent`` of the documents are rearranged, ``spm_percent`` of those as
    suffix, prefix, middle and the others as prefix, suffix, middle.  Which
    ones, and where they are cut, follows from ``seed`` and the id alone, so
    rows that repeat an id and a text come out alike.  A null text is empty.
    Empty texts, and texts that hold a sentinel, stay ``plain`` and have no
    part lengths.  A null id is hashed as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"_draw{i}") for i in range(4)]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            rows = []
            texts = batch.column("_text").cast(pa.binary()).to_pylist()
            for text, *draw in zip(texts, *(batch.column(f"_draw{i}").to_pylist() for i in range(4)), strict=True):
                ends = word_ends(text)
                if not text or marks.any_in(text) or draw[2] % 100 >= percent:
                    rows.append((len(ends), "plain", text, None, None))
                    continue
                first, last = sorted(d % (len(ends) + 1) for d in draw[:2])
                start, end = (int(ends[i - 1]) if i else 0 for i in (first, last))
                form = "spm" if draw[3] % 100 < spm_percent else "psm"
                rows.append((len(ends), form, bytes(move_middle(text, start, end, form, marks)),
                             _characters(text[:start]), _characters(text[start:end])))
            n, forms, outputs, before, moved = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(n, pa.int64()), pa.array(forms), _strings(outputs),
                 pa.array(before, pa.int64()), pa.array(moved, pa.int64())],
                [*keep, "n", "form", "output", "prefix_chars", "middle_chars"])

    rows = docs.select(*keep, F.coalesce(F.col(text_column), F.lit("")).alias("_text"), *draws)
    return rows.mapInArrow(transform, _schema(docs, keep, n="long", form="string", output="string", prefix_chars="long", middle_chars="long"))


def restore_texts(filled: DataFrame, keep: list[str], marks: Sentinels = MARKS) -> DataFrame:
    """The columns ``keep`` with ``restored``, the text rebuilt from ``output`` and ``form`` alone."""

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_output"):
            outputs = batch.column("_output").cast(pa.binary()).to_pylist()
            texts = [restore(o, f, marks) for o, f in zip(outputs, batch.column("_form").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), _strings(texts)], [*keep, "restored"])

    rows = filled.select(*keep, F.col("output").alias("_output"), F.col("form").alias("_form"))
    return rows.mapInArrow(rebuild, _schema(filled, keep, restored="string"))


def _schema(rows: DataFrame, keep: list[str], **added: str) -> StructType:
    """Schema of the kept columns and the added ones, given by name and type."""
    return rows.select(*keep, *(F.lit(None).cast(kind).alias(name) for name, kind in added.items())).schema


def _strings(values: Iterable[bytes]) -> pa.Array:
    return pa.array(values, pa.binary()).cast(pa.string(), safe=False)


def document_middle_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange every document for fill-in-the-middle training and rebuild its text; returns checksums of both."""
    filled = fill_in_middle(spark.read.parquet(table_path(data_dir, "documents")), ["doc_id"])
    digests = filled.withColumn("output_sha256", F.sha2("output", 256))
    kept = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256"]
    return restore_texts(digests, kept).select(*kept, F.sha2("restored", 256).alias("restored_sha256"))
