"""Token ids of a corpus as flat binary files, ready to be memory-mapped for training.

A folder of token files holds, for each part:

- ``NAME.ids``: the token ids of its documents, one after the other, as
  little-endian unsigned integers (16 bits if the vocabulary fits, else 32);
- ``NAME.offsets``: where each document begins in ``NAME.ids``, and its end,
  as 64-bit integers;
- ``NAME.docs``: the document ids as 64-bit integers.

``index.json`` lists the parts in document order with the number of ids
before each, which is all a reader needs to find any position of the corpus.
"""

from __future__ import annotations

import itertools
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattlens.llm import shared_files
from wattlens.llm.text_batches import byte_level_pieces, ragged_positions, slices, sum_runs, with_space
from wattlens.session import job_folder, table_path

#: Distinct pieces a task remembers before it starts afresh; bounds memory, not results.
MAX_PIECES = 1_500_000

_WHITE_SPACE = re.compile(r"\s")

#: Stands for a null document id in the files.
NULL_ID = np.iinfo(np.int64).min


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct piece of text once."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        #: Whether a token begins with a space, and so begins a piece.
        self.leads = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self._forget()

    def _forget(self) -> None:
        self.codes = byte_level_pieces()
        self.ids = np.zeros(0, self.dtype)
        self.start = self.length = np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype) for e in found]

    def _encode_joined(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces without white space as one text, which costs less than one
        call each; the tokens that begin with a space tell them apart."""
        ids, = self._encode([" " + " ".join(pieces)])
        start = np.flatnonzero(self.leads[ids])
        return ids, np.diff(np.r_[start, len(ids)])

    def _encode_each(self, pieces: list) -> tuple[np.ndarray, np.ndarray]:
        each = self._encode([with_space(p) for p in pieces])
        return np.concatenate(each), np.fromiter(map(len, each), np.int64, len(each))

    def _learn(self, pieces: list) -> None:
        """Add the ids of new pieces; the arrays ``start`` and ``length`` find them by code."""
        ordinary = np.fromiter((isinstance(p, str) and p != "" and not _WHITE_SPACE.search(p) for p in pieces),
                               bool, len(pieces))
        start, length = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        encoded, end = [self.ids], len(self.ids)
        for places, encode in ((np.flatnonzero(ordinary), self._encode_joined),
                               (np.flatnonzero(~ordinary), self._encode_each)):
            for block in (places[i:i + 1000] for i in range(0, len(places), 1000)):
                ids, size = encode([pieces[i] for i in block])
                length[block], start[block] = size, end + np.cumsum(size) - size
                encoded.append(ids)
                end += len(ids)
        self.ids = np.concatenate(encoded)
        self.start, self.length = np.concatenate([self.start, start]), np.concatenate([self.length, length])

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all the texts, ``end_id`` after each, and the number of each."""
        if len(self.codes) > MAX_PIECES:
            self._forget()
        known = len(self.codes)
        codes = [self.codes.of(t) for t in texts]
        self._learn(self.codes.since(known))
        flat = np.concatenate(codes)
        length = self.length[flat]
        ids = self.ids[ragged_positions(self.start[flat], length)]
        size = sum_runs(length, np.fromiter(map(len, codes), np.int64, len(codes)))
        return np.insert(ids, np.cumsum(size), end_id), size + 1


_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(tokenizer_file: str) -> PieceEncoder:
    """The worker process's encoder, kept between its tasks."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = PieceEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0,
                      id_column: str = "doc_id", text_column: str = "text") -> list[dict]:
    """Encode every text and write token files to ``folder``; returns the index.

    Documents are dealt to parts by ranges of their id and sorted inside a
    part, so the files hold them in ascending order, null ids first.  A null
    or empty text is ``end_id`` alone.  Repeated ids are kept, in any order.
    Every attempt of a task writes files of its own, and the index names
    those of the attempt that succeeded, so a lost executor leaves at most
    files that nothing reads.
    """
    shared_files.make_folder(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        sizes, doc_ids = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
        with shared_files.open_for_write(f"{folder}/{name}.ids") as out:
            for batch in slices(batches):
                ids, size = encoder.encode([t or "" for t in batch.column("text").to_pylist()], end_id)
                out.write(ids.tobytes())
                sizes.append(size)
                doc_ids.append(batch.column("id").fill_null(NULL_ID).to_numpy())
        offsets = np.cumsum(np.concatenate(sizes))
        for suffix, values in (("offsets", offsets), ("docs", np.concatenate(doc_ids))):
            with shared_files.open_for_write(f"{folder}/{name}.{suffix}") as out:
                out.write(values.astype("<i8").tobytes())
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "name": name, "docs": len(offsets) - 1, "ids": int(offsets[-1]),
              "dtype": encoder.dtype.str}])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    written = (rows.repartitionByRange("id").sortWithinPartitions("id")
               .mapInArrow(write, "part long, name string, docs long, ids long, dtype string").collect())
    parts = [r.asDict() for r in sorted(written, key=lambda r: r["part"]) if r["docs"]]
    for part, before in zip(parts, itertools.accumulate((p["ids"] for p in parts), initial=0), strict=False):
        part["before"] = before
    shared_files.write_json(f"{folder}/index.json", parts)
    return parts


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """One row per document of the token files: its id, the number of ids before it in
    the corpus, its own number of ids and their CRC-32 as 32-bit integers; ``with_ids``
    adds the ids."""
    parts = shared_files.read_json(f"{folder}/index.json")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (parts[i] for batch in batches for i in batch.column("id").to_pylist()):
            path = f"{folder}/{part['name']}"
            ids = shared_files.read_array(f"{path}.ids", part["dtype"])
            offsets = shared_files.read_array(f"{path}.offsets", "<i8")
            doc_ids = shared_files.read_array(f"{path}.docs", "<i8")
            for i in range(0, len(doc_ids), 1000):
                edges = offsets[i:i + 1001]
                each = [ids[a:b] for a, b in itertools.pairwise(edges)]
                known = doc_ids[i:i + 1000]
                columns = [pa.array(known, mask=known == NULL_ID), pa.array(edges[:-1] + part["before"]),
                           pa.array(np.diff(edges)),
                           pa.array([zlib.crc32(x.astype("<u4")) for x in each], pa.int64())]
                if with_ids:
                    columns.append(pa.array([x.astype(np.int64) for x in each], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    return spark.range(0, len(parts), 1, max(1, len(parts))).mapInArrow(read, schema)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files and report each one's place and checksum, read from the files."""
    folder = job_folder(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(table_path(data_dir, "documents")), folder, tokenizer)
    return read_token_files(spark, folder)
