"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed character n-grams.  Document
frequencies cover every labelled text; the regression itself is fitted by
follow-the-regularised-leader steps with elastic-net penalties on a bounded
sample of each language, and its scores are calibrated by a temperature.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.llm.text_batches import slices, with_text
from wattlens.session import table_path

#: Hash buckets of the n-grams, and the longest n-gram.
BUCKETS, LONGEST = 1 << 15, 3

#: Labelled texts of each language that the regression is fitted on, about; document frequencies use all.
SAMPLE_PER_LANGUAGE = 1500

#: The prediction for texts without a letter.
UNDETERMINED = "und"


@functools.cache
def _letters() -> np.ndarray:
    """For each code point the lower-case letter it stands for, or a space."""
    every = map(chr, range(0x110000))
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else 32 for c in every), np.uint32, 0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's character n-grams and how often each occurs; none if it has no letter."""
    code = _letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
    if not (code != 32).any():
        return np.zeros(0, np.int64), np.zeros(0)
    code = np.concatenate([[32], code, [32]]).astype(np.uint32)
    code = code[~((code == 32) & (np.roll(code, 1) == 32) & (np.arange(len(code)) > 0))]
    key, found = np.zeros(len(code), np.uint32), []
    for n in range(LONGEST):
        key = key[:len(code) - n] * np.uint32(0x01000193) + code[n:] + np.uint32(1)
        found.append((key * np.uint32(0x9E3779B1)) >> np.uint32(17))
    counts = np.bincount(np.concatenate(found), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used, counts[used].astype(float)


@dataclass
class LanguageModel:
    """Languages, inverse document frequencies, weights (bucket by language), offsets and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability."""
        used, values = tf_idf(text, self.idf)
        if not len(used) or not self.languages:
            return UNDETERMINED, 0.0
        chance = _softmax((values @ self.weights[used] + self.offsets) / self.temperature)
        best = int(chance.argmax())
        return self.languages[best], min(1.0, float(chance[best]))


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def tf_idf(text: str | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's buckets and their unit-length TF-IDF values, term counts damped by a logarithm."""
    used, counts = ngram_counts(text)
    values = (1 + np.log(counts)) * idf[used]
    return used, values / max(np.sqrt(values @ values), 1e-12)


class FollowTheRegularisedLeader:
    """Per-coordinate FTRL-proximal steps on the multinomial log loss."""

    def __init__(self, classes: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros((BUCKETS + 1, classes))  # the last row is the offset
        self.n = np.zeros((BUCKETS + 1, classes))

    def weights(self, rows: np.ndarray) -> np.ndarray:
        z, n = self.z[rows], self.n[rows]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def step(self, used: np.ndarray, values: np.ndarray, label: int) -> None:
        rows, x = np.append(used, BUCKETS), np.append(values, 1.0)
        w = self.weights(rows)
        error = _softmax(x @ w)
        error[label] -= 1
        gradient = np.outer(x, error)
        n = self.n[rows]
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha
        self.z[rows] += gradient - sigma * w
        self.n[rows] = n + gradient**2


def fit(texts: list[str], labels: list[str], idf: np.ndarray, epochs: int = 3, seed: int = 0) -> LanguageModel:
    """Fit on four fifths of the texts and set the temperature on the rest."""
    languages = sorted(set(labels))
    y = np.array([languages.index(x) for x in labels])
    order = np.random.default_rng(seed).permutation(len(texts))
    features = [tf_idf(t, idf) for t in texts]
    held, seen = order[:len(order) // 5], order[len(order) // 5:]
    leader = FollowTheRegularisedLeader(len(languages))
    for _ in range(epochs):
        for i in seen:
            if len(features[i][0]):
                leader.step(*features[i], y[i])
    w = leader.weights(np.arange(BUCKETS + 1))
    model = LanguageModel(languages, idf, w[:-1], w[-1], 1.0)
    if len(held):
        scores = np.array([v @ model.weights[u] + model.offsets for u, v in (features[i] for i in held)])
        loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(held)), y[held]] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))
    return model


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts and, per n-gram bucket, how many texts hold it, over all rows of column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                held[ngram_counts(text)[0]] += 1
                held[BUCKETS] += 1
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["bucket", "texts"])

    total = np.zeros(BUCKETS + 1, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, texts long").groupBy("bucket").agg(
            F.sum("texts").alias("texts")).collect():  # BUCKETS + 1 rows at most
        total[row["bucket"]] = row["texts"]
    return int(total[BUCKETS]), total[:BUCKETS]


def fit_language_model(labelled: DataFrame, key_column: str = "doc_id",
                       per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on rows with ``text`` and ``lang``; rows without either are ignored.

    Document frequencies come from all rows.  The regression sees about
    ``per_language`` texts of each language, chosen by a hash of the key
    column, so that repeated runs choose the same ones.  No labelled row
    gives a model that knows no language.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select(
        "text", F.col("lang").cast("string").alias("lang"), F.xxhash64(F.col(key_column).cast("string")).alias("key"))
    size = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not size:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    n, held = document_frequencies(rows)
    idf = np.log((1 + n) / (1 + held)) + 1

    share = F.create_map(*[F.lit(x) for lang, count in size.items() for x in (lang, per_language / count)])
    sample = rows.where((F.pmod("key", F.lit(1 << 20)) / (1 << 20)) < share[F.col("lang")])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by([("key", "ascending"), ("text", "ascending")])
        if table.num_rows:
            model = fit(table["text"].to_pylist(), table["lang"].to_pylist(), idf)
            used = np.flatnonzero(model.weights.any(1))
            yield pa.RecordBatch.from_pylist([{
                "languages": model.languages, "used": used, "weights": model.weights[used].ravel(),
                "offsets": model.offsets, "temperature": model.temperature}])

    # One task fits the bounded sample; only the non-zero weights return.
    fitted = sample.repartition(1).mapInArrow(
        train, "languages array<string>, used array<long>, weights array<double>, offsets array<double>, "
               "temperature double").collect()
    languages = fitted[0]["languages"] if fitted else []
    weights = np.zeros((BUCKETS, len(languages)))
    if fitted:
        weights[fitted[0]["used"]] = np.reshape(fitted[0]["weights"], (-1, len(languages)))
    return LanguageModel(languages, idf, weights, np.array(fitted[0]["offsets"] if fitted else []),
                         fitted[0]["temperature"] if fitted else 1.0)


def predict_language(docs: DataFrame, model: LanguageModel, keep: list[str], text_column: str = "text") -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score``, the calibrated probability.

    A null text, or one without a letter, is ``und`` with score 0.  Nothing
    but the text is read for a prediction.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = [model.predict(t) for t in batch.column(text).to_pylist()]
            lang, score = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                [*keep, "lang_pred", "score"])

    rows, text = with_text(docs, keep, text_column)
    schema = docs.select(*keep, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit_language_model(docs.where(~held_out()))
    return predict_language(docs, model, ["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
