"""Prepares the documents of a corpus for training a language model.

Each stage takes the documents that the one before kept and returns those it
keeps, with the same columns; the last returns token ids.  ``run`` writes
every stage's result as Parquet to the shared folder and goes on from there,
so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.llm.contamination import contamination, find_passages
from wattlens.llm.language import UNDETERMINED, fit_language_model, predict_language
from wattlens.llm.near_duplicates import near_duplicate_classes
from wattlens.llm.quality_model import score_quality, trusted_documents
from wattlens.llm.sentence_pieces import encode_pieces, piece_model
from wattlens.session import materialize, table_path

#: Probability below which a text is taken to be in none of the known languages.
LEAST_LANGUAGE_SCORE = 0.4


def small_batches(spark: SparkSession) -> None:
    """Send Python tasks at most a thousand whole documents, or about 4 MB of them, at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or in no known language; fill in missing language labels."""
    small_batches(spark)
    found = predict_language(docs, fit_language_model(docs), docs.columns)
    kept = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are less likely, as a whole or in one run of characters, than trusted ones of their language.

    Texts that are null or empty are dropped too; rows are judged one by one, so repeated rows share their fate.
    """
    small_batches(spark)
    return score_quality(docs, trusted_documents(spark, data_dir), docs.columns).where("accepted").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class.

    A document is told from others by its id and text together: different
    texts that share an id, or have none, are compared like any others, and
    of rows that repeat both one stays.
    """
    small_batches(spark)
    rows = docs.withColumn("_id_and_text", F.xxhash64("doc_id", "text"))
    first = near_duplicate_classes(rows, "_id_and_text").where("_id_and_text = class_id").select("_id_and_text").distinct()
    kept = rows.join(first.hint("merge"), "_id_and_text", "left_semi").dropDuplicates(["_id_and_text", "doc_id"])
    return kept.select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is text of benchmark items; a null text has none."""
    small_batches(spark)
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    return contamination(find_passages(docs, items, docs.columns, slop=0)).where("NOT contaminated").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document, none for a null text; repeated rows are encoded alike."""
    small_batches(spark)
    return encode_pieces(docs, piece_model(), ["doc_id", "lang", "source"])


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark text", drop_benchmark_text),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of the documents that pass every stage."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
