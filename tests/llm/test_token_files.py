import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tests.llm.test_token_counts import FILE, ODD
from wattlens.llm.token_files import PieceEncoder, read_token_files, write_token_files


def test_ids_equal_the_library():
    rng = np.random.default_rng(6)
    alphabet = list("aabcdeth  \n'.,!1é\t") + ["ing", " the", "<|endoftext|>"]
    texts = ODD + ["".join(rng.choice(alphabet, rng.integers(1, 60))) for _ in range(2000)]
    ids, size = PieceEncoder(FILE).encode(texts, 0)
    expected = [[*e.ids, 0] for e in Tokenizer.from_file(FILE).encode_batch(texts, add_special_tokens=False)]
    assert size.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_round_trip_through_files(spark, tmp_path):
    library = Tokenizer.from_file(FILE)
    texts = {i * 7 % 101: t for i, t in enumerate(ODD * 4)} | {200: None}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, ids string")
    write_token_files(docs.repartition(5), str(tmp_path / "tokens"), FILE)
    found = read_token_files(spark, str(tmp_path / "tokens"), with_ids=True).orderBy("doc_id").collect()
    start = 0
    for row, doc_id in zip(found, sorted(texts), strict=True):
        ids = [*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        checksum = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert tuple(row) == (doc_id, start, len(ids), checksum, ids)
        start += len(ids)
    assert sum(os.path.getsize(tmp_path / "tokens" / f) for f in os.listdir(tmp_path / "tokens") if f.endswith(".ids")) == 2 * start


def test_no_rows_null_and_repeated_ids(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a b"), (3, "c"), (3, "c")], "doc_id long, text string")
    write_token_files(docs.limit(0), str(tmp_path / "none"), FILE)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
    write_token_files(docs, str(tmp_path / "some"), FILE)
    found = read_token_files(spark, str(tmp_path / "some")).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in found] == [(None, 0, 3), (3, 3, 2), (3, 5, 2)]
