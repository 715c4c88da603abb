import hashlib
import random
import re

from wattlens.llm.contamination import document_contamination, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    """Hit words and occurring items by comparing every window with every place."""
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        terms = plain_words(item_text)
        for w in {tuple(terms[i:i + 13]) for i in range(max(1, len(terms) - 12))} - {()}:
            for at in range(len(words) - len(w) + 1):
                if tuple(words[at:at + len(w)]) == w:
                    hit.update(range(at, at + len(w)))
                    found.add(item)
    return len(words), len(hit), {i for i in found if i is not None}


def odd_tables(spark):
    rng = random.Random(3)
    vocabulary = ["a", "b", "Été", "c1", "the", "x-y"]
    items = [(i % 9, " ".join(rng.choices(vocabulary, k=k))) for i, k in enumerate([1, 3, 12, 13, 14, 20, 30, 3, 5, 16])]
    items += [(50, None), (51, "?!"), (None, "the the the the a b"), (52, "A a a a")]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(60)))) for i in range(80)]
    docs += [(100 + i, f"{d[1]} {t or ''}. {d[1]}") for i, (d, (_, t)) in enumerate(zip(docs, items))]
    docs += [(200, None), (201, ""), (202, "a " * 5000), (202, "a " * 5000)]
    return docs, items, spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS items"), \
        spark.createDataFrame(items, "item_id long, text string")


def test_equals_brute_force_in_any_number_of_blocks(spark):
    docs, items, doc_rows, item_rows = odd_tables(spark)
    expected = sorted((i, *brute_force(t, items)) for i, t in docs)
    for block_words in (1_000_000, 40):
        found = find_passages(doc_rows, item_rows, ["doc_id"], block_words=block_words).collect()
        got = sorted((r.doc_id, r.n_words, sum(p.end - p.start for p in r.passages), set(r["items"])) for r in found)
        assert got == expected
        assert all(set(r["items"]) <= set(r.near_items) for r in found)
    assert find_passages(doc_rows.limit(0), item_rows, ["doc_id"]).count() == 0
    assert find_passages(doc_rows, item_rows.limit(0), ["doc_id"]).where("size(items) > 0").count() == 0


def test_proximity_finds_shifted_words(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    texts = [item.replace("five", "five extra"), item.replace("five six", "six five"), item.replace("five", "other")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_passages(docs, spark.createDataFrame([("q", item)], "item_id string, text string"), ["doc_id"])
    assert [(r["items"], r.near_items) for r in found.orderBy("doc_id").collect()] == [([], ["q"]), ([], ["q"]), ([], [])]


def test_job_on_documents(spark, sf_dir):
    docs = dict(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect())
    items = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/benchmark.parquet").select("item_id", "text").collect()]
    found = document_contamination(spark, sf_dir).collect()
    assert len(found) == len(docs) and any(r.contaminated for r in found)
    for row in [r for r in found if r.n_items][:25] + found[:5]:
        n, hit, ids = brute_force(docs[row.doc_id], items)
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (n, hit, len(ids), digest)
        assert row.contaminated == (hit > 0 and 20 * hit >= n)
