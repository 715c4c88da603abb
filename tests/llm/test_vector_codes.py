import hashlib
import math

import numpy as np
import pytest

from wattlens.llm.vector_codes import compress_vectors, embedding_codes, reassign, with_label_sum


def plain_lloyd(vectors, parts, size, rounds):
    """Codebooks, entries and distances, every part compared with every entry in whole numbers."""
    x = np.array(vectors, np.int64).reshape(len(vectors), parts, -1)
    books = x[:size].swapaxes(0, 1).copy()
    for step in range(rounds + 1):
        distance = ((x[:, :, None] - books[None]) ** 2).sum(3)
        entries = distance.argmin(2)
        if step < rounds:
            for p in range(parts):
                for e in range(len(books[p])):
                    held = x[entries[:, p] == e, p]
                    if len(held):
                        books[p, e] = held.sum(0) // len(held)
    return books, entries, distance.min(2)


def test_equals_full_scans_with_ties_and_copies(spark):
    rng = np.random.default_rng(3)
    # Few different values make many ties; copies make entries that never win.
    vectors = rng.integers(-3, 4, (1500, 8)).tolist() + [[1] * 8] * 500 + rng.integers(-200, 200, (1000, 8)).tolist()
    vectors = [vectors[i] for i in rng.permutation(len(vectors))]
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame([rows[i] for i in rng.permutation(len(rows))], "vec_id long, embedding array<long>, vector string")
    coded, books = compress_vectors(table.repartition(7), ["vec_id"], size=32)
    found = sorted(map(tuple, coded.collect()))
    expected = plain_lloyd(vectors, 4, 32, 4)
    assert np.array_equal(books, expected[0])
    assert [r[1] for r in found] == expected[1].tolist() and [r[2] for r in found] == expected[2].tolist()


def test_only_moved_entries_are_compared():
    entries = np.array([[0.0], [10.0], [20.0], [4.0]])
    parts = np.array([[1.0], [2.0], [12.0], [19.0]])
    entry, distance = np.array([0, 0, 1, 3]), np.array([1.0, 4.0, 4.0, 99.0])
    entries[1] = np.nan  # it did not move, so nothing but the last part may look at it
    with np.errstate(invalid="ignore"):
        reassign(parts[:3], entries, np.array([3]), entry[:3], distance[:3])
    assert entry.tolist() == [0, 0, 1, 3] and distance.tolist() == [1.0, 4.0, 4.0, 99.0]
    reassign(parts[3:], np.array([[0.0], [10.0], [20.0], [4.0]]), np.array([3]), entry[3:], distance[3:])
    assert entry[3] == 2 and distance[3] == 1


def test_unusual_vectors(spark):
    rows = [(2, [1, 2]), (None, [5, 5]), (1, [0, 0]), (1, [0, 0]), (3, None), (4, [None, 1]), (5, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    coded, books = compress_vectors(table, ["vec_id"], parts=2, rounds=0)
    assert books[:, :, 0].tolist() == [[0, 0, 1, 5], [0, 0, 2, 5]]
    assert sorted(((r.vec_id or 9, r.entries) for r in coded.collect())) == [(1, [0, 0]), (1, [0, 0]), (2, [2, 2]), (9, [3, 3])]
    none, books = compress_vectors(table.limit(0), ["vec_id"])
    assert none.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="length"):
        compress_vectors(spark.createDataFrame([(1, [1]), (2, [1, 2])], table.schema), ["vec_id"], parts=1)


def test_label_sums_of_frequent_rare_and_null_labels(spark):
    rows = [(i, None if i % 3 == 0 else 7 if i % 3 == 1 else i, i) for i in range(6000)]
    found = with_label_sum(spark.createDataFrame(rows, "id long, label long, error long"), "label", "error", "total").collect()
    sums = {}
    for _, label, error in rows:
        sums[label] = sums.get(label, 0) + error
    assert len(found) == 6000 and all(r.total == sums[r.label] for r in found)


def test_registered_job(spark, sf_dir):
    rows = sorted(spark.read.parquet(f"{sf_dir}/embeddings.parquet").collect())
    books, entries, distances = plain_lloyd([[math.floor(1024 * x) for x in r.embedding] for r in rows], 4, 256, 4)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = {}
    for r, d in zip(rows, distances.sum(1).tolist()):
        by_label[r.label] = by_label.get(r.label, 0) + d
    expected = [(r.vec_id, bytes(e.tolist()).hex(), d, by_label[r.label], digest) for r, e, d in zip(rows, entries, distances.sum(1).tolist())]
    assert sorted(map(tuple, embedding_codes(spark, sf_dir).collect())) == expected


def test_registered_job_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([(1, None, None)], "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert embedding_codes(spark, str(tmp_path)).count() == 0
