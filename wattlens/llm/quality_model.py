"""Text quality by the perplexity of a modified Kneser-Ney model trained on trusted text.

The model predicts each character from the four before it.  Counts,
continuation counts and back-off weights are aggregated and joined as tables
keyed by n-gram.  Tasks then look up the n-grams of whole documents in the
finished tables, and a document passes if its perplexity is one that trusted
documents of its language have under a model that was not trained on them.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.llm.shared_files import make_folder, resolve
from wattlens.llm.text_batches import held_in_worker, slices, with_text
from wattlens.session import job_folder, materialize, table_path

#: Characters of the longest n-gram.
ORDER = 5

#: Share of a language's trusted documents that pass without the model having learned from them.
QUANTILE = 0.995

#: Parts of the trusted text, each scored by the model that has its number and learns from the others.  The last learns from all.
FOLDS = 5
MODELS = range(FOLDS + 1)

#: Characters of the runs that are also judged by themselves.
STRETCH = 5

#: Bytes of text whose n-grams are held at a time.
SLICE_BYTES = 500_000

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each led by line breaks as context, and the length of each text."""
    size = np.fromiter((len(t or "") for t in texts), np.int64, len(texts))
    joined = "".join("\n" * (ORDER - 1) + (t or "") for t in texts).replace("\0", " ")
    return np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32), size


def _keys(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For n from 0 to ``ORDER`` a 64-bit hash of the n characters that end at each place."""
    key, factor = np.zeros(len(codes), np.uint64), np.uint64(1)
    yield key
    for n in range(ORDER):
        key = key.copy()
        factor = np.uint64(int(factor) * int(_BASE) % (1 << 64))
        key[n:] += (codes[:len(codes) - n].astype(np.uint64) + np.uint64(1)) * factor
        yield key


def _text_places(size: np.ndarray) -> np.ndarray:
    """Places of the texts' own characters among the codes."""
    return np.arange(int(size.sum())) + np.repeat((ORDER - 1) * np.arange(1, len(size) + 1), size)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``gram`` and ``n0``, ``n1``...: how often each run of ``ORDER`` characters occurs in column ``text``
    outside each fold, and last anywhere.  Each of these counts trains a model of its own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            codes, size = _codes(batch.column("text").to_pylist())
            at, fold = _text_places(size), np.repeat(batch.column("fold").to_numpy(), size)
            for key in _keys(codes):  # the last is that of whole n-grams
                pass
            # The fold takes part in the hash like one more character.
            key = key[at] + fold.astype(np.uint64) * np.uint64(pow(int(_BASE), ORDER + 1, 1 << 64))
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            grams = codes[at[first][:, None] + np.arange(1 - ORDER, 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(fold[first]), pa.array(grams.copy().view(f"<U{ORDER}").ravel().tolist(), pa.string()), pa.array(n)], ["fold", "gram", "n"])

    counted = texts.select("text", "fold").mapInArrow(count, "fold long, gram string, n long").groupBy("gram")
    return counted.agg(*(F.sum(F.when(F.col("fold") != i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in MODELS))


def _discounts(seen: dict[int, int]) -> list[float]:
    """What is taken off counts of one, two and more, from how many n-grams have each count up to four."""
    n1, n2, n3, n4 = (seen.get(i, 0) or 1 for i in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    return [min(max(c - (c + 1) * y * b / a, 0.1), c - 0.1) for c, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


def write_kneser_ney(counts: DataFrame, folder: str) -> None:
    """Write the interpolated modified Kneser-Ney models of ``count_ngrams`` as one table.

    It has a row for each n-gram, by length and hash, and for each model i
    ``log_p{i}`` (of its last character after the others) and ``log_backoff{i}``
    (the weight of the shorter context where nothing longer than the n-gram
    was seen before a character), null where the model has none.
    """
    orders = [materialize(counts)]
    for _ in range(ORDER - 1):
        # Shorter n-grams count by how many different characters precede them.
        orders.append(materialize(orders[-1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(
            *(F.count_if(F.col(f"n{i}") > 0).alias(f"n{i}") for i in MODELS))))
    characters = orders[-1].agg(*(F.count_if(F.col(f"n{i}") > 0) for i in MODELS)).first()
    lower = None
    for order in reversed(orders):
        seen = order.agg(*(F.count_if(F.col(f"n{i}") == c) for i in MODELS for c in range(1, 5))).first()
        rows = order.withColumn("context", F.expr("substring(gram, 1, length(gram) - 1)"))
        for i in MODELS:
            discounts = F.array(*map(F.lit, _discounts(dict(enumerate(seen[4 * i:4 * i + 4], 1)))))
            n = F.col(f"n{i}")
            rows = rows.withColumn(f"d{i}", F.when(n > 0, discounts[F.least(n, F.lit(3)).cast("int") - 1]).otherwise(0.0))
        contexts = materialize(rows.groupBy("context").agg(
            *(F.sum(f"n{i}").alias(f"total{i}") for i in MODELS),
            *(F.try_divide(F.sum(f"d{i}"), F.sum(f"n{i}")).alias(f"backoff{i}") for i in MODELS)))
        rows = rows.join(contexts, "context")
        if lower is not None:
            rows = rows.withColumn("ending", F.expr("substring(gram, 2)")).join(
                lower.select(F.col("gram").alias("ending"), *(F.col(f"p{i}").alias(f"shorter{i}") for i in MODELS)), "ending")
        shorter = [F.lit(1 / (characters[i] + 1)) if lower is None else F.col(f"shorter{i}") for i in MODELS]
        lower = materialize(rows.select("gram", *(F.when(F.col(f"n{i}") > 0, (
            F.col(f"n{i}") - F.col(f"d{i}")) / F.col(f"total{i}") + F.col(f"backoff{i}") * shorter[i]).alias(f"p{i}") for i in MODELS)))
        for rows, gram, value, name in ((lower, "gram", "p", "log_p"), (contexts, "context", "backoff", "log_backoff")):
            values = {f"{m}{i}": F.log(f"{value}{i}") if m == name else F.lit(None).cast("double") for m in ("log_p", "log_backoff") for i in MODELS}
            rows.select(F.col(gram).alias("gram"), *(v.alias(c) for c, v in values.items())).mapInArrow(
                _hash_grams, "length byte, key long, " + ", ".join(f"{c} float" for c in values)).write.mode("append").parquet(folder)


def _hash_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the model with the length and hash of each n-gram in place of its characters."""
    for batch in batches:
        grams, values = batch.column("gram").to_pylist(), batch.schema.names[1:]
        length = np.fromiter(map(len, grams), np.int64, len(grams))
        codes = np.frombuffer(("\n" * ORDER + "".join(grams)).encode("utf-32-le"), np.uint32)
        ends, keys = ORDER + np.cumsum(length), np.zeros(len(grams), np.uint64)
        for n, key in enumerate(_keys(codes)):
            keys[length == n] = key[ends[length == n] - 1] if n else 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(length.astype(np.int8)), pa.array(keys.view(np.int64)), *(batch.column(c).cast(pa.float32()) for c in values)],
            ["length", "key", *values])


class HashedValues:
    """An open-addressing table from 64-bit keys to numbers, read and filled many keys at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.shift = np.uint64(64 - max(4, (2 * len(keys)).bit_length()))
        size = 1 << (64 - int(self.shift))
        self.mask = size - 1
        self.keys, self.values, self.used = np.zeros(size, np.uint64), np.zeros(size, np.float32), np.zeros(size, bool)
        slot, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            free = left[~self.used[slot[left]]]
            self.keys[slot[free]], self.values[slot[free]] = keys[free], values[free]
            self.used[slot[free]] = True
            left = left[self.keys[slot[left]] != keys[left]]
            slot[left] = (slot[left] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _BASE) >> self.shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, NaN where there is none."""
        slot = self._slot(keys)
        same = self.keys[slot] == keys
        out = np.where(same & self.used[slot], self.values[slot], np.float32(np.nan))
        left = np.flatnonzero(~same & self.used[slot])
        while len(left):
            slot[left] = (slot[left] + 1) & self.mask
            held = left[self.used[slot[left]]]
            same = self.keys[slot[held]] == keys[held]
            out[held[same]] = self.values[slot[held[same]]]
            left = held[~same]
        return out


class CharacterModel:
    """One of the models as a task reads it from the shared folder."""

    def __init__(self, folder: str, model: int):
        system, path = resolve(folder)
        schema = pa.schema({"length": pa.int8(), "key": pa.int64(), f"log_p{model}": pa.float32(), f"log_backoff{model}": pa.float32()})
        table = ds.dataset(path, schema, format="parquet", filesystem=system, exclude_invalid_files=True).to_table()
        length, _, log_p, backoff = (c.to_numpy() for c in table.columns)
        keys = table["key"].to_numpy().view(np.uint64)
        pick = lambda values, n: (chosen := np.flatnonzero((length == n) & ~np.isnan(values)), HashedValues(keys[chosen], values[chosen]))[1]
        self.log_p = [None, *(pick(log_p, n) for n in range(1, ORDER + 1))]
        self.backoff = [pick(backoff, n) for n in range(ORDER)]
        self.unseen = -np.log(int(((length == 1) & ~np.isnan(log_p)).sum()) + 1.0)

    def perplexities(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Perplexity per character of each text, and of its least likely run of ``STRETCH`` characters; NaN without characters."""
        codes, size = _codes(texts)
        keys, at = list(_keys(codes)), _text_places(size)
        total, left = np.zeros(len(at)), np.arange(len(at))
        for n in range(ORDER, 0, -1):
            found = self.log_p[n].get(keys[n][at[left]])
            missing = np.isnan(found)
            total[left[~missing]] += found[~missing]
            left = left[missing]
            context = keys[n - 1][at[left] - 1] if n > 1 else np.zeros(len(left), np.uint64)
            total[left] += np.nan_to_num(self.backoff[n - 1].get(context))
        total[left] += self.unseen
        sums = np.concatenate([[0.0], np.cumsum(total)])
        ends = np.cumsum(size)
        worst = np.full(len(size), np.nan)
        filled = size > 0
        if filled.any():
            # The run that begins at each character, cut off where its text ends.
            begin = np.arange(len(total))
            end = np.minimum(begin + STRETCH, np.repeat(ends, size))
            runs = np.where((end - begin == STRETCH) | (begin == np.repeat(ends - size, size)), (sums[end] - sums[begin]) / (end - begin), 0)
            worst[filled] = np.exp(-np.minimum.reduceat(runs, (ends - size)[filled]))
        with np.errstate(invalid="ignore"):
            return np.exp(-(sums[ends] - sums[ends - size]) / size), worst


def score_quality(docs: DataFrame, trusted: DataFrame, keep: list[str], id_column: str = "doc_id",
                  text_column: str = "text", language_column: str = "lang", quantile: float = QUANTILE) -> DataFrame:
    """The columns ``keep`` with ``perplexity``, that of the text's ``worst`` run of characters, and ``accepted``.

    ``trusted`` lists the ids of the documents to learn from.  A document is
    accepted if its perplexity is at most the ``quantile`` of the trusted
    documents of its language, each scored by a model of the folds it is not
    in; one of a language without such scores is held to the quantile over
    all.  Null and empty texts have no perplexity and are not accepted.  With
    trusted text in one fold at most there is no limit, and all others are.
    """
    spark = docs.sparkSession
    known = trusted.select(F.col(id_column).alias("_id")).where("_id IS NOT NULL").distinct()
    # Copies of a text share its fold: no model is asked about a text that it has seen.
    fold = F.pmod(F.xxhash64(text_column), F.lit(FOLDS))
    texts = docs.select(F.col(id_column).alias("_id"), F.col(language_column).alias("lang"), F.col(text_column).alias("text"), fold.alias("fold"))
    # Labels grow with the corpus, so they are never broadcast, also where they are still few.
    texts = materialize(texts.join(known.hint("merge"), "_id", "left_semi").drop("_id"))
    folder = job_folder(spark, "character-model")
    write_kneser_ney(count_ngrams(texts), folder)

    def scored_by(number: int, rows: DataFrame, text: str, columns: list[str]) -> DataFrame:
        """The columns with ``perplexity`` and ``worst`` of each text under one of the models."""

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = held_in_worker((folder, number), lambda: CharacterModel(folder, number))
            for batch in slices(batches, text, SLICE_BYTES):
                values = model.perplexities(batch.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in columns), *(pa.array(v, mask=np.isnan(v)) for v in values)], [*columns, "perplexity", "worst"])

        empty = F.lit(None).cast("double")
        return rows.mapInArrow(score, rows.select(*columns, empty.alias("perplexity"), empty.alias("worst")).schema)

    columns = [*keep, "_lang"]
    scored = scored_by(FOLDS, *with_text(docs.withColumn("_lang", F.col(language_column)), columns, text_column), columns)
    folds = [r["fold"] for r in texts.select("fold").distinct().collect()]
    passes = F.col("perplexity").isNotNull()
    if len(folds) > 1:
        unseen = functools.reduce(DataFrame.unionByName, (scored_by(i, texts.where(F.col("fold") == i), "text", ["lang"]) for i in sorted(folds)))
        limits = unseen.rollup("lang").agg(
            *(F.percentile_approx(c, F.lit(quantile), F.lit(100_000)).alias(c) for c in ("perplexity", "worst")), F.grouping("lang").alias("all"))
        limits = limits.orderBy("all").collect()  # one row per language; the total replaces that of null
        for c in ("perplexity", "worst"):
            own = {r["lang"]: r[c] for r in limits}
            overall = own.pop(None)
            own = F.create_map(*[F.lit(x) for pair in own.items() for x in pair])[F.col("_lang")] if own else F.lit(None)
            passes &= F.col(c) <= F.coalesce(own, F.lit(float("inf") if overall is None else overall))
    return scored.select(*keep, "perplexity", "worst", F.coalesce(passes, F.lit(False)).alias("accepted"))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that reviewers found good and not toxic."""
    return spark.read.parquet(table_path(data_dir, "labels")).where("quality = 1 AND toxic = 0")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted ones, and whether it passes."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return score_quality(docs, trusted_documents(spark, data_dir), ["doc_id", "lang"])
