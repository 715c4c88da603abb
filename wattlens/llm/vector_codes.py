"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

One codebook per part is trained by Lloyd's method on all vectors.  Every
row keeps the number and the exact distance of the entry each of its parts
was assigned to.  When an entry stayed where it was, its parts need to look
only at the entries that moved; the other parts look at all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.session import materialize, table_path

#: Labels with more rows than one in this many are few, so their sums can be broadcast.
FREQUENT = 1000


def _nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equals, and its squared distance."""
    distance = (parts**2).sum(1)[:, None] - 2 * (parts @ entries.T) + (entries**2).sum(1)
    entry = distance.argmin(1)
    return entry, distance[np.arange(len(parts)), entry]


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, entry: np.ndarray, distance: np.ndarray) -> None:
    """Assign each part to its nearest entry, given its ``entry`` and ``distance`` before those ``moved``."""
    lost = np.isin(entry, moved)
    entry[lost], distance[lost] = _nearest(parts[lost], entries)
    if len(moved):
        kept = np.flatnonzero(~lost)
        rival, nearer = _nearest(parts[kept], entries[moved])
        rival = moved[rival]
        better = (nearer < distance[kept]) | ((nearer == distance[kept]) & (rival < entry[kept]))
        entry[kept[better]], distance[kept[better]] = rival[better], nearer[better]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A row of the matrix per list."""
    ends = np.arange(0, values.size + 1, values.shape[1])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.ravel().astype(np.int64)).cast(kind))


def _assign(rows: DataFrame, books: np.ndarray, moved: list[np.ndarray] | None) -> DataFrame:
    """Rows with ``entries`` and ``distances`` of their parts brought up to date with the codebooks."""
    columns = [c for c in rows.columns if c not in ("entries", "distances")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _matrix(batch.column("vector")).reshape(batch.num_rows, len(books), -1)
            if moved is None:
                found = [_nearest(parts[:, p], book) for p, book in enumerate(books)]
                entries, distances = (np.stack(x, 1) for x in zip(*found, strict=True))
            else:
                entries, distances = _matrix(batch.column("entries")).astype(np.int64), _matrix(batch.column("distances"))
                for p, book in enumerate(books):
                    reassign(parts[:, p], book, moved[p], entries[:, p], distances[:, p])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), _lists(entries, pa.int32()), _lists(distances, pa.int64())],
                [*columns, "entries", "distances"])

    empty = F.array().cast("array<int>").alias("entries"), F.array().cast("array<long>").alias("distances")
    return rows.mapInArrow(run, rows.select(*columns, *empty).schema)


def _means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry at the mean of its parts, rounded down."""
    n_parts, size, width = books.shape
    columns = ["part", "entry", "n", *(f"x{i}" for i in range(width))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts, size, 1 + width))
        for batch in batches:
            parts = _matrix(batch.column("vector")).reshape(batch.num_rows, n_parts, width)
            entries = _matrix(batch.column("entries")).astype(np.int64)
            for p in range(n_parts):
                values = [None, *parts[:, p].T]  # first the counts, then the sums
                total[p] += np.stack([np.bincount(entries[:, p], v, size) for v in values], 1)
        part, entry = np.nonzero(total[:, :, 0])
        sums = total[part, entry].astype(np.int64).T
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (part, entry, *sums)], columns)

    partial = rows.select("vector", "entries").mapInArrow(run, ", ".join(f"{c} long" for c in columns))
    out = books.copy()
    for part, entry, n, *sums in partial.groupBy("part", "entry").agg(*(F.sum(c) for c in columns[2:])).collect():  # one row per entry
        out[part, entry] = np.array(sums) // n
    return out


def compress_vectors(vectors: DataFrame, keep: list[str], id_column: str = "vec_id", vector_column: str = "embedding",
                     parts: int = 4, size: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Rows of ``keep`` with ``entries`` and ``distances`` of each part, and the codebooks (part, entry, component).

    ``vectors`` has whole-number components and one length that ``parts``
    divides, else a ``ValueError`` is raised.  The codebooks start with the
    vectors of the ``size`` smallest ids and are moved ``rounds`` times; with
    fewer vectors they have fewer entries.  Null and empty vectors, and those
    with null components, are left out.  Rows with a null or repeated id are
    coded like others; null ids come last.  Distances are exact below 2**53.
    """
    vector = F.col(vector_column).cast("array<long>").alias("vector")
    rows = vectors.select(*keep, F.col(id_column).alias("_id"), vector).where("size(vector) > 0 AND forall(vector, x -> x IS NOT NULL)")
    first = rows.orderBy(F.asc_nulls_last("_id"), "vector").select("vector").limit(size).collect()
    lengths = {r[0] for r in rows.select(F.size("vector")).distinct().limit(2).collect()}
    if len(lengths) > 1 or any(n % parts for n in lengths):
        raise ValueError(f"vectors must have one length that {parts} divides")
    books = np.array([r.vector for r in first], float).reshape(len(first), parts, -1 if first else 0).swapaxes(0, 1)
    rows, moved = rows.drop("_id"), None
    for _ in range(rounds if first else 0):
        rows = materialize(_assign(rows, books, moved))
        before, books = books, _means(rows, books)
        moved = [np.flatnonzero((a != b).any(1)) for a, b in zip(before, books, strict=True)]
    return _assign(rows, books, moved).drop("vector"), books.astype(np.int64)


def with_label_sum(rows: DataFrame, label: str, value: str, name: str) -> DataFrame:
    """Rows with the sum ``name`` of ``value`` over all rows of equal ``label``, nulls together."""
    totals = rows.groupBy(F.col(label).alias("_label")).agg(F.sum(value).alias(name), F.count("*").alias("_n"))
    limit = rows.count() / FREQUENT
    same = F.col(label).eqNullSafe(F.col("_label"))
    # At most FREQUENT labels exceed the limit.  Their rows need no shuffle, and no other label has many rows.
    frequent = F.broadcast(totals.where(F.col("_n") > limit))
    often = rows.join(frequent, same)
    seldom = rows.join(frequent, same, "left_anti").join(totals.where(F.col("_n") <= limit).hint("merge"), same)
    return often.unionByName(seldom).drop("_label", "_n")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as four bytes, with its squared error in steps of 1/1024 and that of its label."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).where(
        "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))").withColumn("embedding", steps)
    coded, books = compress_vectors(vectors, ["vec_id", "label"])
    code = F.array_join(F.transform("entries", lambda e: F.lpad(F.lower(F.hex(e)), 2, "0")), "")
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d)
    coded = materialize(coded.select("vec_id", "label", code.alias("code"), error.alias("error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return with_label_sum(coded, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
