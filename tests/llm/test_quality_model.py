import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wattlens.llm.quality_model import ORDER, STRETCH, document_quality, score_quality

TRUSTED = ["the cat sat on the mat. the cat ate.", "a dog and a cat ran to the mat", "the end"] * 3 + ["on and on the dog ran"]


def brute_force(trusted):
    """Modified Kneser-Ney in plain dictionaries; returns the perplexity function."""
    pad = "\n" * (ORDER - 1)
    counts = [Counter(t[i:i + ORDER] for t in (pad + x for x in trusted) for i in range(len(t) - ORDER + 1))]
    while len(counts) < ORDER:
        counts.append(Counter(g[1:] for g in counts[-1]))
    size = len(counts[-1])
    discounts = []
    for c in counts:
        n = [list(c.values()).count(i) or 1 for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        discounts.append([min(max(k + 1 - (k + 2) * y * n[k + 1] / n[k], 0.1), k + 0.9) for k in range(3)])

    def p(gram):
        if not gram:
            return 1 / (size + 1)
        level = ORDER - len(gram)
        same = {g: n for g, n in counts[level].items() if g[:-1] == gram[:-1]}
        if not same:
            return p(gram[1:])
        off = lambda n: discounts[level][min(n, 3) - 1]
        held = same[gram] - off(same[gram]) if gram in same else 0
        return (held + sum(map(off, same.values())) * p(gram[1:])) / sum(same.values())

    def perplexity(text):
        t = pad + text
        return math.exp(-sum(math.log(p(t[i:i + ORDER])) for i in range(len(t) - ORDER + 1)) / len(text))

    return perplexity


def test_perplexity_equals_brute_force(spark):
    texts = [*TRUSTED, "the dog sat", "zzz qqq", "x", "the cat " * 3000]
    docs = spark.createDataFrame([(i, t, "en", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, perplexity int")
    trusted = docs.where(f"doc_id < {len(TRUSTED)}").select("doc_id")
    found = {r.doc_id: r for r in score_quality(docs, trusted, ["doc_id"]).collect()}
    expected = brute_force(TRUSTED)
    for i, text in enumerate(texts[:-1]):
        assert found[i].perplexity == pytest.approx(expected(text), rel=1e-5)
        assert found[i].worst >= found[i].perplexity * (1 - 1e-6) or len(text) % STRETCH
    assert all(found[i].accepted for i in range(len(TRUSTED)))
    assert not found[len(TRUSTED) + 1].accepted


def test_odd_rows(spark):
    rows = [(1, "good text here", "en"), (2, None, "en"), (3, "", None), (4, "good text", None), (4, "good text", None), (None, "good", "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(1,), (1,), (None,), (9,)], "doc_id long")
    found = score_quality(docs, trusted, ["doc_id", "lang"]).collect()
    assert sorted((r.doc_id or 0, r.perplexity is None) for r in found) == [(0, False), (1, False), (2, True), (3, True), (4, False), (4, False)]
    assert not any(r.accepted for r in found if r.perplexity is None)
    assert all(r.accepted == (r.perplexity is not None) for r in score_quality(docs, trusted.limit(0), ["doc_id"]).collect())
    assert score_quality(docs.limit(0), trusted, ["doc_id"]).count() == 0


def test_job_tells_labelled_quality_apart(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    found = document_quality(spark, f"{data_root}/sf0.1").join(labels, "doc_id").cache()
    accepted = F.avg(F.col("accepted").cast("int")).alias("share")
    share = {r.quality: r.share for r in found.where("toxic = 0").groupBy("quality").agg(accepted).collect()}
    assert share[1] > 0.97 and share[0] < 0.3
    # Only the English texts among the toxic ones hold abuse.
    assert found.where("quality = 1 AND toxic = 1 AND lang = 'en'").agg(accepted).first().share < 0.1


def test_clean_documents_kept_out_of_training_pass(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    good = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("quality = 1 AND toxic = 0")
    kept_out = good.where("pmod(hash(doc_id), 5) = 0")
    found = score_quality(docs, good.join(kept_out, "doc_id", "left_anti"), ["doc_id", "lang"]).join(kept_out, "doc_id")
    share = {r.lang: r.share for r in found.rollup("lang").agg(F.avg(F.col("accepted").cast("int")).alias("share")).collect()}
    assert share[None] > 0.98 and min(share.values()) > 0.93
