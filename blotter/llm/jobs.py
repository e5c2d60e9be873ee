"""Ready-to-run corpus jobs: ``(spark, data_dir) -> DataFrame`` over the tables of a data folder.

The folder holds one Parquet table per name: ``documents`` (doc_id, text, lang,
source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id,
text) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import decontaminate, embedding_dedup, labels, line_dedup, mixing, near_dups, pii, quality, resampling, secrets, sharding, tokens, toxicity


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rank_file() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, out of 64."""
    docs = table(spark, data_dir, "documents").select("doc_id")
    return sharding.assign_shards(docs, "doc_id", [f"shard-{k:02d}" for k in range(sharding.SHARDS)])


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that stand in an earlier document, and the number of lines removed."""
    return line_dedup.remove_repeated_chunks(table(spark, data_dir, "documents").select("doc_id", "text"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return near_dups.near_duplicates(table(spark, data_dir, "documents"), percent=85)


def group_near_equal_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 and more."""
    return embedding_dedup.near_equal_vectors(table(spark, data_dir, "embeddings"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of every document."""
    return tokens.token_digests(table(spark, data_dir, "documents"), rank_file())


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least four fifths of a benchmark item, one row per document and item."""
    return decontaminate.contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def _scored(docs: DataFrame, threshold: float) -> DataFrame:
    return docs.select("doc_id", labels.is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; 0.3 and more is predicted to be good."""
    docs = table(spark, data_dir, "documents")
    return _scored(quality.score_quality(docs.select("doc_id", "text"), docs, table(spark, data_dir, "labels")), 0.3)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; 0.5 and more is predicted to be toxic."""
    docs = table(spark, data_dir, "documents")
    return _scored(toxicity.score_toxicity(docs.select("doc_id", "text"), docs, table(spark, data_dir, "labels")), 0.5)


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, digest and spans."""
    return secrets.secret_digests(table(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by pattern, digest and spans."""
    return pii.personal_data_digests(table(spark, data_dir, "documents"))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark: weight, score and rank of every document."""
    return resampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that a mix of one and a half times the corpus takes, with sources weighted 3, 1, 2 in turn."""
    return mixing.mix_sources(table(spark, data_dir, "documents"))
