import hashlib
import re

import numpy as np

from wattlens.llm import middle_filling
from wattlens.llm.middle_filling import fill_in_middle, restore_texts, reverse

WORDS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

# Made up for the test: white space of all kinds, marks inside texts, halves of marks at cuts.
ODD = [None, "", " ", "\n\t ", "a", " a", "a ", "one two  three\n\nfour ", "<P> inside", "x <S>", "<M>", "<S <P <M > S> P>", "a b c", "日本 語 🙂 é",
       "word " * 20_000, "a" * 200_001 + " b", "same text", "same text"]


def expected(doc_id, text):
    """The rearranged text by plain joining of its words."""
    text = text or ""
    words = WORDS.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(words), "plain", text, None, None
    a, b = sorted((h[0] % (len(words) + 1), h[1] % (len(words) + 1)))
    prefix, middle, suffix = ("".join(w) for w in (words[:a], words[a:b], words[b:]))
    if h[3] % 100 < 80:
        return len(words), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(words), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_equals_plain_joining_and_restores(spark):
    rng = np.random.default_rng(7)
    alphabet = ["a", "é", "🙂", " ", "\n", "\t", "<", ">", "P", "S", "M", "<P", "S>", "word"]
    texts = ODD * 6 + ["".join(rng.choice(alphabet, rng.integers(0, 40))) for _ in range(2000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, _text string")
    filled = fill_in_middle(docs, ["doc_id", "text"]).cache()
    found = {r.doc_id: r for r in filled.collect()}
    assert {r.form for r in found.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(texts):
        assert tuple(found[i])[2:] == expected(i, text), (i, (text or "")[:50])
    assert restore_texts(filled, ["text"]).where("restored != coalesce(text, '')").count() == 0


def test_null_and_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (5, "a b c")], "doc_id long, text string")
    found = fill_in_middle(docs, ["doc_id"], percent=100).collect()
    assert len(found) == 3 and found[1] == found[2] and all(r.form != "plain" for r in found)
    assert fill_in_middle(docs.limit(0), ["doc_id"]).count() == 0


def test_reversal_in_blocks(monkeypatch):
    monkeypatch.setattr(middle_filling, "BLOCK", 7)
    for size in (0, 1, 2, 13, 14, 15, 100):
        data = np.arange(size + 4)
        reverse(data, 2, 2 + size)
        assert data.tolist() == [0, 1, *range(size + 1, 1, -1), size + 2, size + 3]


def test_registered_job_restores_every_document(spark, sf_dir):
    found = middle_filling.document_middle_filling(spark, sf_dir).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    assert len(found) == len(texts)
    for r in found:
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
        assert r.output_sha256 == hashlib.sha256(expected(r.doc_id, texts[r.doc_id])[2].encode()).hexdigest()
