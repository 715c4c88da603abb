"""Exact k nearest neighbours in the plane by multi-level grid blocking.

Training points are keyed by grid cell and replicated to the 3 x 3 block of
cells around them, so one equi-join on the cell key pairs every query point
with the training points of its block.  The k best candidates (distance,
then smaller id) are the exact answer when the k-th distance is strictly
less than the distance from the query to the edge of its block: no point
outside the block can be as close.  Query points that fail this test (too
few candidates, or a sparse neighbourhood) go to the next level, whose cells
are four times wider, until every point is resolved.  Dense areas resolve
on the finest level with a handful of candidates; only the sparse
remainder pays for the coarse levels, so no pair enumeration over the whole
data takes place.

Points with more than two coordinates are blocked on a two-dimensional
orthonormal projection of them (the caller supplies the projected columns,
for instance the two leading principal directions) while distances use
every coordinate.  A projection never lengthens a distance, so a training
point outside the block is still farther than the block edge and the same
test proves the answer exact.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlens.session import materialize

LEVEL_FACTOR = 4


def _cell(c, size):
    return F.floor(F.col(c) / F.lit(size)).cast("long")


def base_cell_size(train: DataFrame, x: str, y: str, k: int) -> float:
    """A cell width at which the central half of the training points holds
    about k points per cell (approximate quartiles are enough: the size only
    affects speed, never the result)."""
    q = train.agg(F.percentile_approx(x, [0.25, 0.75], 1000).alias("qx"),
                  F.percentile_approx(y, [0.25, 0.75], 1000).alias("qy"),
                  F.count(F.lit(1)).alias("n")).first()
    n = max(int(q["n"]), 1)
    span_x = max(q["qx"][1] - q["qx"][0], 1e-9) if q["qx"] else 1.0
    span_y = max(q["qy"][1] - q["qy"][0], 1e-9) if q["qy"] else 1.0
    return max(math.sqrt(span_x * span_y * 2.0 * k / n), 1e-9)


def knn_2d(train: DataFrame, test: DataFrame, k: int, key: str = "id", x: str = "x", y: str = "y",
           payload: list[str] = (), cell_size: float | None = None) -> DataFrame:
    """(query key, rank 1..k, neighbour key, distance, payload...) of the k
    nearest training points of every query point; ties by smaller key.

    ``train`` and ``test`` carry ``key``, ``x``, ``y`` (non-null); training
    ``payload`` columns are returned with each neighbour.
    """
    return knn_blocked(train, test, k, key, (x, y), None, payload, cell_size)


def knn_blocked(train: DataFrame, test: DataFrame, k: int, key: str = "id", grid: tuple[str, str] = ("x", "y"),
                dims: list[str] | None = None, payload: list[str] = (), cell_size: float | None = None,
                level_factor: int = LEVEL_FACTOR) -> DataFrame:
    """Exact k nearest neighbours by Euclidean distance over ``dims``
    (default: the two ``grid`` columns), blocked on the ``grid`` columns,
    which must be an orthonormal projection of ``dims``.  Returns (query,
    rank, neighbour, distance, payload...); distance ties by smaller key.
    Cells widen by ``level_factor`` from one level to the next; a smaller
    factor suits many dimensions, where a projected block collects
    candidates quickly as it grows.
    """
    payload = list(payload)
    gx, gy = grid
    dims = list(dims) if dims else [gx, gy]
    size = cell_size or base_cell_size(train, gx, gy, k)
    tr = train.select(F.col(key).alias("_nk"), F.col(gx).alias("_tx"), F.col(gy).alias("_ty"),
                      *[F.col(d).alias(f"_td{i}") for i, d in enumerate(dims)], *payload)
    pending = materialize(test.select(F.col(key).alias("_qk"), F.col(gx).alias("_qx"), F.col(gy).alias("_qy"),
                                      *[F.col(d).alias(f"_qd{i}") for i, d in enumerate(dims)]))
    tcols = ["_nk", "_tx", "_ty"] + [f"_td{i}" for i in range(len(dims))]
    n_train = tr.count()
    results = []
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    sq = sum((F.pow(F.col(f"_qd{i}") - F.col(f"_td{i}"), 2) for i in range(len(dims))), F.lit(0.0))
    dist = F.sqrt(sq)
    extent = max([0.0, *(abs(v) for frame, names in ((tr, ("_tx", "_ty")), (pending, ("_qx", "_qy"))) for v in
                         frame.agg(*[f(n) for n in names for f in (F.min, F.max)]).first() if v is not None)])
    c = size / level_factor
    while not pending.isEmpty():
        if c > 4 * extent + size:
            # One block has held every point, so only coordinates without a distance are left.
            raise ValueError("query and training points need finite coordinates")
        c *= level_factor
        q = pending.select("*", _cell("_qx", c).alias("_cx"), _cell("_qy", c).alias("_cy"))
        t = tr.select("*", _cell("_tx", c).alias("_bx"), _cell("_ty", c).alias("_by"), F.explode(offsets).alias("_o"))
        t = t.select(*tcols, *payload, (F.col("_bx") + F.col("_o.dx")).alias("_cx"),
                     (F.col("_by") + F.col("_o.dy")).alias("_cy"))
        edge = F.least(F.col("_qx") - (F.col("_cx") - 1) * c, (F.col("_cx") + 2) * c - F.col("_qx"),
                       F.col("_qy") - (F.col("_cy") - 1) * c, (F.col("_cy") + 2) * c - F.col("_qy"))
        pairs = q.join(t, ["_cx", "_cy"]).select("_qk", "_nk", dist.alias("distance"), edge.alias("_edge"), *payload)
        if n_train > k:
            # Only a neighbour closer than the block edge can be proven: every
            # training point that close lies inside the block, so a query with
            # k such candidates has its exact answer among them.
            pairs = pairs.where(F.col("distance") < F.col("_edge"))
        w = Window.partitionBy("_qk").orderBy("distance", "_nk")
        top = materialize(pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
        status = top.groupBy("_qk").agg(F.count(F.lit(1)).alias("_m"))
        ok = status.where(F.col("_m") == F.lit(min(n_train, k))).select("_qk")
        resolved = top.join(ok, "_qk", "left_semi")
        results.append(resolved.select("_qk", "rank", "_nk", "distance", *payload))
        pending = materialize(pending.join(ok, "_qk", "left_anti"))
    if not results:
        nothing = tr.limit(0).crossJoin(pending.limit(0))
        return nothing.select(F.col("_qk").alias("query"), F.lit(0).alias("rank"), F.col("_nk").alias("neighbour"),
                              F.lit(0.0).alias("distance"), *payload)
    out = functools.reduce(DataFrame.unionByName, results)
    return out.withColumnRenamed("_qk", "query").withColumnRenamed("_nk", "neighbour")
