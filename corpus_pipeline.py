"""From raw documents to token ids: the stages of preparing a training corpus, in order.

Toxic documents go, then lines that repeat across documents, then near-duplicate documents.
The rest is mixed to the target share of each language and encoded. Every stage takes what the
one before it kept, with the columns of the documents table; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.chunk_reuse import encode_documents, with_digests
from wardstat.llm.line_dedup import drop_repeated_lines
from wardstat.llm.mixing import LANGUAGE_WEIGHTS, copies, fit_mix, language_labels, text_rate
from wardstat.llm.pieces import tokenizer_path
from wardstat.llm.simhash import near_duplicates
from wardstat.llm.tables import read_table
from wardstat.llm.toxicity import category_probabilities, toxicity_chain
from wardstat.session import work_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the classifier chain gives less than an even chance of being toxic."""
    return docs.where(category_probabilities(spark, toxicity_chain(spark, sf_dir))[1] < 0.5)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each without the lines that an earlier one holds; `n_chars` follows the text."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    kept = drop_repeated_lines(docs, carry=others)
    value = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*(value.get(c, F.col("carried").getField(c)).alias(c) for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group; those without an id stay."""
    groups = near_duplicates(docs, shingle_words=3, max_bits=3)
    return docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, as often as the language targets ask for: once at least."""
    mix, _ = fit_mix(docs, language_labels(spark, sf_dir), LANGUAGE_WEIGHTS, least_rate=1.0)
    times = copies(text_rate(spark, mix), F.col("doc_id"))
    return docs.select(F.struct("*").alias("row"), F.explode(F.array_repeat(F.lit(True), times))).select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with their number and the digests of ids and decoded text."""
    return with_digests(encode_documents(docs, tokenizer_path("byte_bpe_50k.json")), "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("simhash_dedup", without_near_duplicates),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each written and read again, and return the last one's result."""
    folder = work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
