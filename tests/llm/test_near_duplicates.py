import random

import numpy as np
import pytest

from tests.llm.test_contamination import plain_words
from wattlens.llm import near_duplicates
from wattlens.llm.near_duplicates import connected_components, near_duplicate_classes, shingles, signatures


def shingle_set(text):
    words = plain_words(text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    """Smallest id of each document's component, comparing all pairs."""
    sets = {i: shingle_set(t) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and (texts[a] == texts[b] or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) > 0):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in texts}


def test_classes_equal_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts, passage = {}, " ".join(rng.choices(words, k=60))
    for group in range(25):
        base = rng.choices(words, k=rng.choice([3, 8, 60, 200]))
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, len(base) // 60])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts[len(texts)] = " ".join(copy) + (f". {passage}" if group % 3 == 0 else "")
    texts |= {500: None, 501: None, 502: "", 503: "?!", 504: "", 505: "a b", 506: "A, b.", 507: "x " * 30000}
    order = list(texts)
    rng.shuffle(order)
    rows = [(i, texts[i], "c") for i in order] + [(505, "a b", "c"), (None, "a b", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    found = near_duplicate_classes(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.class_id for r in found if r.doc_id is not None} == brute_force(texts)
    assert [r.class_id for r in found if r.doc_id is None] == [None]
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_passages_repeated_once_and_a_thousand_times(spark):
    rng = random.Random(5)
    rows = []
    for pair in range(16):
        own, passage = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) for n in (200, 100))
        rows += [(2 * pair, f"{own} {passage}"), (2 * pair + 1, own + f" {passage}" * 1000)]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_registers_estimate_probability_jaccard():
    ids = np.arange(1, 901, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    agree, exact = [], 300 / 900
    for i in range(20):
        own = ids + np.uint64(i)
        a, b = signatures([(own[:600], np.ones(600, int)), (own[300:], np.ones(600, int))])
        agree.append((a == b).mean())
    assert np.mean(agree) == pytest.approx(exact, abs=0.03)
    assert len(shingles("one two three")[0]) == 1 and len(shingles("a b c d e a b c d e")[0]) == 5


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 200), (203, 203)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}


def test_links_do_not_grow_with_the_square_of_a_group(spark, monkeypatch):
    rng = random.Random(6)
    base, rows = [f"w{i}" for i in range(200)], []
    for i in range(200):
        copy = list(base)
        for _ in range(2 + i % 2):
            copy[rng.randrange(200)] = f"own{rng.random()}"
        rows.append((i, " ".join(copy)))
    edges = []

    def counted(links):
        edges.append(links.where("a != b").distinct().count())
        return connected_components(links)

    monkeypatch.setattr(near_duplicates, "connected_components", counted)
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == brute_force(dict(rows))
    assert max(edges) < 4 * len(rows)
