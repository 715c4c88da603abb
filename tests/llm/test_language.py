import zlib

import pytest

from wattlens.llm.language import document_languages, fit_language_model, ngram_counts, predict_language

# Made up for the test.
LINES = {"en": "the house on the hill was with that of the king and thing", "fr": "une maison est dans le jardin avec les enfants où été",
         "de": "das haus und der garten sind nicht für die schönen kinder"}


def test_held_out_accuracy(spark, sf_dir):
    found = document_languages(spark, sf_dir).join(
        spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang"), "doc_id").toPandas()
    assert (found.held_out == [zlib.crc32(str(i).encode()) % 4 == 2 for i in found.doc_id]).all()
    assert found.score.between(0, 1).all()
    unseen = found[found.held_out]
    right = unseen.lang_pred == unseen.lang
    assert right.mean() > 0.97
    # Calibrated: the mean score is near the share of right answers.
    assert unseen.score.mean() == pytest.approx(right.mean(), abs=0.05)


def test_odd_texts(spark):
    rows = [(i, " ".join(LINES[k].split()[i % 5:]), k) for i in range(60) for k in LINES]
    model = fit_language_model(spark.createDataFrame([*rows, (1, None, "en"), (2, "x y", None)], "doc_id long, text string, lang string"))
    odd = [(1, None), (2, ""), (3, "123 !! \n"), (4, "the king " * 20000), (4, "the king " * 20000), (None, "der garten und die kinder")]
    docs = spark.createDataFrame([(*r, "zz", 1) for r in odd], "doc_id long, text string, lang string, score int")
    found = sorted(((r.doc_id or 0, r.lang_pred) for r in predict_language(docs, model, ["doc_id"]).collect()))
    assert found == [(0, "de"), (1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en")]
    assert predict_language(docs.limit(0), model, ["doc_id"]).count() == 0


def test_no_labels_and_no_letters(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert predict_language(docs, fit_language_model(docs), ["doc_id"]).first().lang_pred == "und"
    assert len(ngram_counts("12 ?")[0]) == 0
    assert sum(ngram_counts("ab  a")[1]) == 6 + 5 + 4  # " ab a " holds six characters
