import itertools
import os

import numpy as np
from sentencepiece import SentencePieceProcessor

from tests.llm.test_token_counts import ODD
from wattlens.llm.sentence_pieces import PieceCoder, SharedPrefixViterbi, document_pieces, encode_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library():
    rng = np.random.default_rng(8)
    alphabet = list("aaabcdethinos  \n'.,!1é\t▁") + ["ing", " the", "<s>", "🙂", "ll"]
    texts = ODD + ["".join(rng.choice(alphabet, rng.integers(1, 60))) for _ in range(4000)]
    library, coder = SentencePieceProcessor(model_file=FILE), PieceCoder(FILE)
    ids, size = coder.encode(texts)
    ends = np.cumsum(size)
    found = [ids[e - n:e].tolist() for e, n in zip(ends, size)]
    assert [(t, f) for t, f in zip(texts, found) if f != library.encode(t)] == []
    assert [coder.decode(f) for f in found] == [t.replace("▁", " ") for t in texts]


def test_highest_sum_of_scores():
    rng = np.random.default_rng(2)
    scores = {"".join(p): -float(rng.random() * 3 + 1) for n in (1, 2, 3) for p in itertools.product("ab", repeat=n)}
    words = sorted({"".join(rng.choice(["a", "b"], rng.integers(1, 9))) for _ in range(60)} | {"", "axb"})
    for word, pieces in zip(words, SharedPrefixViterbi(scores, merging=False).divide(words), strict=True):
        assert "".join(pieces) == word
        if "x" not in word:
            cuts = itertools.chain.from_iterable(itertools.combinations(range(1, len(word)), k) for k in range(len(word)))
            divisions = [[word[i:j] for i, j in itertools.pairwise([0, *c, len(word)])] for c in cuts] if word else [[]]
            best = max(sum(scores.get(p, -1e9) for p in d) for d in divisions)
            assert abs(sum(scores[p] for p in pieces) - best) < 1e-9


def test_null_empty_and_repeated_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "a  b", 0), (3, "a  b", 0), (None, "word " * 30000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece_ids int")
    found = {(r.doc_id, len(r.piece_ids), r.restored) for r in encode_pieces(docs, FILE, ["doc_id"]).collect()}
    assert found == {(1, 0, True), (2, 0, True), (3, 3, True), (None, 30001, True)}
    assert encode_pieces(docs.limit(0), FILE, ["doc_id"]).count() == 0


def test_job_on_documents(spark, sf_dir):
    library = SentencePieceProcessor(model_file=FILE)
    texts = dict(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect())
    found = document_pieces(spark, sf_dir).collect()
    assert len(found) == len(texts) and all(r.restored for r in found)
    assert all(r.piece_ids == library.encode(texts[r.doc_id]) for r in found)
