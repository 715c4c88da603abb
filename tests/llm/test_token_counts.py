import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from wattlens.llm.token_counts import TokenCounter, count_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made up for the test: spacing, repeats, scripts and special strings that tokenizers trip over.
ODD = ["", " ", "  ", "a", " a", "a ", "a  b", "a   b", "a \n b\n\n c\t\td", "aaaaaaaaaaa" * 30, "  lead", "it's 'tis we'll",
       "x<|endoftext|> y <|endoftext|>", "<|endoftext|>", "été ça 12345 日本語　テスト 🙂🙂", "a\x1cb \x1c c", "\x85 a", "\r\n \r\n x",
       "!!!!!!!! ???", "word," * 50, "tab\t after", "a  b", "​ zero", "1a2b3c", "a" * 3000 + " " * 500 + "b"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def test_counts_equal_the_library(library):
    rng = np.random.default_rng(5)
    alphabet = list("aabcdeth  \n'.,!1é\t") + ["ing", " the", "  "]
    texts = ODD + ["".join(rng.choice(alphabet, rng.integers(1, 60))) for _ in range(2000)]
    counted = TokenCounter(FILE).count(texts)
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [(t, c) for t, c, e in zip(texts, counted, expected) if c != e] == []


def test_null_empty_repeated_rows_and_extra_columns(spark, library):
    rows = [(1, None, 7), (2, "", 7), (2, "", 7), (None, "one two", 7), (5, "word " * 1100, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = sorted(map(tuple, count_tokens(docs, FILE).collect()), key=str)
    long = len(library.encode(rows[4][1]).ids)
    assert found == sorted([(1, 0, 0, False), (2, 0, 0, False), (2, 0, 0, False), (None, 7, 2, False),
                            (5, 5500, long, True)], key=str)
    assert count_tokens(docs.limit(0), FILE).count() == 0
