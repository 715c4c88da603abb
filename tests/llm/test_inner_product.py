import numpy as np

from pyspark.sql import functions as F

from wattlens.llm.inner_product import nearest_embeddings, top_inner_products


def brute_force(vectors, queries, k=5):
    out = []
    for q in queries:
        scores = [(-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q])]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_equals_brute_force_over_many_shards(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.integers(-4, 5, 3 if i < 15 else 6) for i in range(700)}
    vectors |= {i: vectors[650] for i in range(700, 950)}  # one very common vector: ties
    rows = [(i, v.tolist(), "x") for i, v in vectors.items()]
    rows += [(2000, None, "x"), (2002, [1, None, 2, 3, 4, 5], "x"), (2004, [], "x"), (None, [1] * 6, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<int>, score string")
    found = top_inner_products(table, F.col("vec_id") % 20 == 0, shard_size=100)
    assert sorted(map(tuple, found.collect())) == brute_force(vectors, range(0, 950, 20))
    assert top_inner_products(table.limit(0), F.lit(True)).count() == 0
    assert top_inner_products(table.where("vec_id = 3"), F.lit(True)).count() == 0


def test_job_on_embeddings(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    vectors = {r.vec_id: np.floor(256 * np.array(r.embedding, float)).astype(int) for r in rows}
    expected = brute_force(vectors, [i for i in vectors if i % 50 == 0])
    assert sorted(map(tuple, nearest_embeddings(spark, sf_dir).collect())) == expected
