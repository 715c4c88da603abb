"""Near-duplicate documents by ProbMinHash signatures.

Each document is a set of five-word shingles weighted by how often they
occur.  Every shingle sends points of a Poisson process, at a rate of its
weight, to random registers, and a register keeps the shingle whose point
comes first.  Points later than the slowest register are never drawn.  Two
documents agree in a register with their probability Jaccard similarity.
A second signature gives every distinct shingle the same weight, so that
agreement equals the similarity of the plain sets however often a passage is
repeated.  Bands of registers of both propose pairs, and the shingles
themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.llm.contamination import words_of
from wattlens.llm.text_batches import free_worker, slices
from wattlens.session import materialize, table_path

#: Words of a shingle, and the least Jaccard similarity of near duplicates.
SHINGLE, SIMILARITY = 5, 0.8

#: A pair at the least similarity shares no band of equal weights with a chance of (1 - 0.8**5)**30, about 7e-6.
BANDS, ROWS = 30, 5
REGISTERS = BANDS * ROWS

#: Sketch bits of 128 in which a pair may differ: six deviations above the mean at the least similarity.
SKETCH_BITS, SKETCH_MISS = 128, 34

#: Further documents with which those outside a bucket's largest component are compared before all pairs are.
MORE_HUBS = 3

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers from 0 to ``n``, modulo 2**64."""
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the text's distinct shingles and how often each occurs.

    A text of fewer than five words, but not none, is one shingle.
    """
    words = words_of(text)
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    data = np.frombuffer(b" ".join(words), np.uint8).astype(np.uint64)
    # A polynomial hash of any range follows from two prefix sums.
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * _powers(_FACTOR, len(data) - 1), dtype=np.uint64)])
    size = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(size + 1) - 1
    start = end - size
    width = min(SHINGLE, len(words))
    start, end = start[:len(words) - width + 1], end[width - 1:]
    return np.unique(_mix((prefix[end] - prefix[start]) * _powers(_INVERSE, len(data))[start]), return_counts=True)


def signatures(sets: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each weighted set the shingle that wins each register; zeros for an empty set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s, _ in sets])
    key = np.concatenate([s for s, _ in sets]) if sets else np.zeros(0, np.uint64)
    # Damped counts: a line repeated a hundred times does not outweigh the rest.
    rate = 1 + np.log(np.concatenate([n for _, n in sets])) if sets else np.zeros(0)
    first = np.full(len(sets) * REGISTERS, np.inf)
    winner = np.zeros(len(sets) * REGISTERS, np.uint64)
    time, drawn, step = np.zeros(len(key)), 0, 1
    while len(key):
        draws = (drawn + 1 + np.arange(step)).astype(np.uint64)
        random = _mix(key[:, None] + draws[None, :] * np.uint64(_FACTOR))
        wait = -np.log(((random >> np.uint64(11)) + np.uint64(1)).astype(float) / 2.0**53) / rate[:, None]
        points = time[:, None] + np.cumsum(wait, 1)
        place = (owner * REGISTERS)[:, None] + (_mix(random) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, place.ravel(), points.ravel())
        won = points == first[place]
        winner[place[won]] = np.broadcast_to(key[:, None], place.shape)[won]
        time = points[:, -1]
        slowest = first.reshape(-1, REGISTERS).max(1)
        live = time < slowest[owner]
        owner, key, rate, time = owner[live], key[live], rate[live], time[live]
        drawn += step
        # Small sets need many points each: draw more at a time, as long as the block stays small.
        step = max(1, min(2 * step, 200_000 // max(1, len(key))))
    return winner.reshape(-1, REGISTERS)


def _bands(winner: np.ndarray) -> np.ndarray:
    """A key for each band of each signature."""
    return _mix((winner.reshape(-1, BANDS, ROWS) * _powers(_FACTOR, ROWS)[1:]).sum(2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band keys, number of shingles and a sketch of one bit per register for each text."""
    free_worker()
    for batch in slices(batches, max_bytes=2_000_000):
        sets = [shingles(t) for t in batch.column("text").to_pylist()]
        winner = signatures([(s, np.ones_like(n)) for s, n in sets])
        plain = _bands(winner)
        weighted = plain.copy()
        # Without repeated shingles both signatures are the same.
        repeats = [i for i, (_, n) in enumerate(sets) if len(n) and n.max() > 1]
        weighted[repeats] = _bands(signatures([sets[i] for i in repeats]))
        size = np.fromiter((len(s) for s, _ in sets), np.int64, len(sets))
        bits = np.packbits((winner[:, :SKETCH_BITS] & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
        bands = np.hstack([plain, weighted])
        filled = np.hstack([np.ones_like(plain, bool), weighted != plain]) & (size > 0)[:, None]
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(filled.sum(1))]), pa.int32()), pa.array(bands[filled]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("digest"), pa.array(size), lists, pa.array(bits[:, 0].copy()), pa.array(bits[:, 1].copy())],
            ["id", "digest", "size", "bands", "sketch_a", "sketch_b"])


def _hash_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [(shingles(t)[0] >> np.uint64(32)).astype(np.uint32).view(np.int32) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.int32()))], ["id", "shingles"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id of its component, for all ends of ``edges`` (``a``, ``b``).

    Alternates two steps that point each node's neighbours to the smallest of
    them, until every component is a star.  No step gathers a node's
    neighbours: each takes a minimum per node and joins it back.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        small = small.select("b", "low").unionByName(lowest.select(F.col("a").alias("b"), "low")).where("b > low").select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        following = materialize(small)
        # A forest of stars: no centre is itself a leaf, and every leaf has one centre.
        leaves = following.groupBy("a").count()
        if following.join(leaves.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() and leaves.where("count > 1").isEmpty():
            centres = following.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return following.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(centres)
        edges = following


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ``class_id``: the smallest id among the documents it is a near duplicate of, directly or through others.

    Documents are near duplicates if their texts are equal or the Jaccard
    similarity of their sets of five-word shingles is at least 0.8.  Texts
    without a word, and null texts, equal only their exact copies.  Rows
    without an id are compared with none and have a null class.  Rows that
    repeat an id are one document if their texts are equal or similar, and
    fall into one class in any case.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    known = rows.where("id IS NOT NULL").withColumn("digest", F.md5(F.coalesce("text", F.lit("\0"))))
    signed = materialize(known.mapInArrow(
        _sign, "id long, digest string, size long, bands array<long>, sketch_a long, sketch_b long"))

    # Equal texts: all but the first are left out of the search.
    first = signed.groupBy("digest").agg(F.min("id").alias("first"))
    copies = materialize(signed.select("id", "digest").join(first, "digest").select("id", "first").distinct())
    originals = signed.join(copies.where("id = first").select("id").distinct(), "id", "left_semi")

    # Buckets that two originals or more share, with the smallest id as the hub of each.
    banded = originals.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    bucketed = materialize(banded.join(shared.select("band", "hub"), "band"))

    outlines = originals.select("id", "size", "sketch_a", "sketch_b")
    members = bucketed.select("id").distinct()
    sets = materialize(rows.join(members.hint("merge"), "id", "left_semi").mapInArrow(_hash_sets, "id long, shingles array<int>")
                       .groupBy("id").agg(F.first("shingles").alias("shingles")))

    def outlined(pairs: DataFrame) -> DataFrame:
        """Pairs whose numbers of shingles and sketches allow the least similarity."""
        for side in ("a", "b"):
            pairs = pairs.join(outlines.select(*(F.col(c).alias(f"{c}_{side}") for c in outlines.columns)),
                               F.col(side) == F.col(f"id_{side}")).drop(f"id_{side}")
        return pairs.where(_alike("a", "b")).select("a", "b", _sketch_gap("a", "b").alias("gap"))

    def similar(pairs: DataFrame) -> DataFrame:
        """Pairs whose shingle sets are similar enough."""
        for side in ("b", "a"):
            pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
        return pairs.where(_similar()).select("a", "b")

    # First each document is compared with one hub, which joins up most of every large group.
    hubs = outlined(bucketed.where("hub < id").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct())
    links = materialize(similar(hubs.groupBy("b").agg(F.min("a").alias("a"))))

    def apart_in(joined: DataFrame) -> DataFrame:
        """Members of the buckets that hold several components, with each bucket's largest."""
        placed = bucketed.join(joined, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
        split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        placed = materialize(placed.join(split.select("band"), "band"))
        largest = placed.groupBy("band", "component").count().groupBy("band").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
        return placed.join(largest, "band")

    # Near copies of one text may be less alike than each is to others of them: those still outside
    # their bucket's largest component try other members of it, each time the one that looks most alike.
    joined = connected_components(links)
    placed = apart_in(joined)
    for attempt in range(MORE_HUBS):
        hub = placed.where("component = largest").groupBy("band").agg(F.min_by("id", F.xxhash64("id", F.lit(attempt))).alias("a"))
        tried = outlined(placed.where("component != largest").join(hub, "band").select("a", F.col("id").alias("b")).distinct())
        found = materialize(similar(tried.groupBy("b").agg(F.min_by("a", F.struct("gap", "a")).alias("a"))))
        if found.isEmpty():
            break
        joined = connected_components(joined.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(found))
        placed = apart_in(joined)

    # Then all pairs of a bucket that are still apart.  One side of such a pair is outside the
    # bucket's largest component, so the members of that are never paired with each other.
    placed = placed.join(outlines, "id").join(sets.withColumnRenamed("shingles", "set"), "id")
    sides = [placed.select("band", "largest", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "component", "size", "sketch_a", "sketch_b", "set")))
             for side in ("a", "b")]
    apart = (F.col("component_a") != F.col("component_b")) & (F.col("component_a") != F.col("largest")) & (
        (F.col("component_b") == F.col("largest")) | (F.col("id_a") < F.col("id_b")))
    # The join itself decides on similarity, so that it makes a row per link and not per pair.
    late = sides[0].join(sides[1].drop("largest").withColumnRenamed("band", "other"), (F.col("band") == F.col("other")) & apart & _alike("a", "b") & _similar())
    late = late.select(F.col("component_a").alias("a"), F.col("component_b").alias("b"))
    links = joined.select(F.col("id").alias("a"), F.col("component").alias("b"))
    classes = connected_components(links.unionByName(late).unionByName(copies.select(F.col("id").alias("a"), F.col("first").alias("b"))))
    return rows.select("id").join(classes, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("component", "id").alias("class_id"))


def _alike(a: str, b: str) -> F.Column:
    """Whether sizes and sketches allow a pair the least similarity."""
    size = lambda f: f(F.col(f"size_{a}"), F.col(f"size_{b}"))
    return (size(F.least) >= SIMILARITY * size(F.greatest)) & (_sketch_gap(a, b) <= SKETCH_MISS)


def _sketch_gap(a: str, b: str) -> F.Column:
    """Number of sketch bits in which a pair differs."""
    return sum(F.bit_count(F.col(f"{s}_{a}").bitwiseXOR(F.col(f"{s}_{b}"))) for s in ("sketch_a", "sketch_b"))


def _similar() -> F.Column:
    """Whether ``set_a`` and ``set_b`` are similar enough."""
    common = F.size(F.array_intersect("set_a", "set_b"))
    return common >= SIMILARITY * (F.size("set_a") + F.size("set_b") - common)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(table_path(data_dir, "documents")))
