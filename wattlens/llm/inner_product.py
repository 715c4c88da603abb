"""Exact top-k inner-product search with ball trees.

The vectors are dealt to shards of bounded size, and each shard's ball tree
is written once to the shared folder.  Queries visit the trees in blocks: a
query opens the node with the highest possible inner product first and stops
when no node can beat its current k-th best score.  It starts with the shard
of its own id and takes the k-th score found there to all other shards.
"""

from __future__ import annotations

import heapq
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlens.llm import shared_files
from wattlens.session import job_folder, materialize, table_path

#: Vectors of a shard, points of a tree's leaf, and queries that visit a tree together.
SHARD_SIZE, LEAF_SIZE, BLOCK_SIZE = 16_384, 64, 4096


@dataclass
class BallTree:
    """Points sorted so that each node holds a run of them.

    ``nodes`` has for each node its first point, the end of its run and its
    left child (the right one follows; 0 marks a leaf).
    """

    ids: np.ndarray
    points: np.ndarray
    nodes: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE) -> BallTree:
        order = np.arange(len(points))
        nodes, centres, radii = [[0, len(points), 0]], [], []
        for node in nodes:  # grows while it is read
            start, end, _ = node
            held = points[order[start:end]].astype(float)
            centre = held.mean(0)
            distance = np.sqrt(((held - centre) ** 2).sum(1))
            centres.append(centre)
            radii.append(distance.max())
            if end - start > leaf_size and distance.max() > 0:
                # Halve along the line through the farthest point and the one farthest from it.
                far = held[distance.argmax()]
                other = held[((held - far) ** 2).sum(1).argmax()]
                middle = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(held @ (other - far), middle)]
                node[2] = len(nodes)
                nodes += [[start, start + middle, 0], [start + middle, end, 0]]
        return cls(ids[order], points[order], np.array(nodes), np.array(centres), np.array(radii))

    def search(self, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its position, and ids and scores of up to ``k`` best points that
        are not its own and do not score below its floor; ties go to the smaller id."""
        norms = np.sqrt((queries.astype(float) ** 2).sum(1))
        bounds = queries @ self.centres.T + np.outer(norms, self.radii)
        # Room for rounding, so that no equal score is cut off.
        bounds += 1e-9 * np.outer(norms, np.sqrt((self.centres**2).sum(1)) + self.radii) + 1e-6
        for i, query in enumerate(queries):
            ids, scores, floor = np.zeros(0, np.int64), np.zeros(0), floors[i]
            heap = [(-bounds[i, 0], 0)]
            while heap and -heap[0][0] >= floor:
                start, end, child = self.nodes[heapq.heappop(heap)[1]]
                if child:
                    for node in (child, child + 1):
                        heapq.heappush(heap, (-bounds[i, node], node))
                    continue
                found = self.points[start:end] @ query
                good = np.flatnonzero((found >= floor) & (self.ids[start:end] != query_ids[i]))
                if len(good):
                    ids, scores = np.append(ids, self.ids[start + good]), np.append(scores, found[good])
                    best = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[best], scores[best]
                    if len(best) == k:
                        floor = max(floor, scores[-1])
            yield i, ids, scores

    def save(self, path: str) -> None:
        for name in ("ids", "points", "nodes", "centres", "radii"):
            with shared_files.open_for_write(f"{path}.{name}") as f:
                f.write(np.ascontiguousarray(getattr(self, name)).tobytes())

    @classmethod
    def load(cls, path: str) -> BallTree:
        ids, nodes = (shared_files.read_array(f"{path}.{n}", "int64") for n in ("ids", "nodes"))
        points, centres, radii = (shared_files.read_array(f"{path}.{n}", "float64") for n in ("points", "centres", "radii"))
        return cls(ids, points.reshape(len(ids), -1), nodes.reshape(-1, 3), centres.reshape(len(radii), -1), radii)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1).astype(float)


def top_inner_products(vectors: DataFrame, is_query: F.Column, k: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding", shard_size: int = SHARD_SIZE) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has whole-number components; scores are exact while they stay
    below 2**53.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; equal scores are ranked by the smaller id.  Null vectors, and
    vectors with null components or a null id, take no part.  Vectors are
    compared with those of the same length only.
    """
    spark = vectors.sparkSession
    rows = materialize(vectors.select(
        F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("asks"))
        .where("id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL)")
        .withColumn("length", F.size("vector")))
    shards = {r["length"]: math.ceil(r["count"] / shard_size) for r in rows.groupBy("length").count().collect()}
    if not shards:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    n_shards = F.create_map(*[F.lit(x) for pair in shards.items() for x in pair])[F.col("length")]
    rows = rows.withColumn("shards", n_shards).withColumn(
        "shard", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int"))
    folder = job_folder(spark, "ball-trees")
    shared_files.make_folder(folder)

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        name = uuid.uuid4().hex  # an attempt that fails leaves files that nothing reads
        BallTree.build(table["id"].to_numpy(), _matrix(table["vector"])).save(f"{folder}/{name}")
        return pa.table({"length": [key[0].as_py()], "shard": [key[1].as_py()], "name": [name]})

    built = rows.groupBy("length", "shard").applyInArrow(build, "length long, shard long, name string").collect()
    trees = {(r["length"], r["shard"]): r["name"] for r in built}  # one entry per shard

    def search(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        tree = BallTree.load(f"{folder}/{trees[key[0].as_py(), key[1].as_py()]}")
        ids = table["id"].to_numpy()
        found = list(tree.search(_matrix(table["vector"]), ids, table["floor"].to_numpy(), k))
        return pa.table({
            "query_id": np.repeat(ids, [len(x) for _, x, _ in found]),
            "vec_id": np.concatenate([x for _, x, _ in found]),
            "score": np.concatenate([s for _, _, s in found]).astype(np.int64)})

    def visit(queries: DataFrame) -> DataFrame:
        return queries.groupBy("length", "shard", "block").applyInArrow(search, "query_id long, vec_id long, score long")

    queries = rows.where("asks")
    blocks = math.ceil(queries.count() / BLOCK_SIZE) or 1
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)))
    found = materialize(visit(queries.withColumn("floor", F.lit(float("-inf")))))
    if max(shards.values()) > 1:
        kth = found.groupBy("query_id").agg(F.min("score").cast("double").alias("kth"), F.count("*").alias("n")).where(F.col("n") == k)
        others = queries.join(kth, F.col("id") == F.col("query_id"), "left").select(
            "id", "vector", "length", "block", F.coalesce("kth", F.lit(float("-inf"))).alias("floor"),
            F.explode(F.array_remove(F.sequence(F.lit(0), (F.col("shards") - 1).cast("int")), F.col("shard"))).alias("shard"))
        found = found.unionByName(visit(others))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings most similar to each in fifty, by inner product of components in steps of 1/256."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    steps = F.transform("embedding", lambda x: F.floor(x * 256))
    return top_inner_products(vectors.withColumn("embedding", steps), F.col("vec_id") % 50 == 0)
