"""Turn raw documents into token ids for training, stage by stage.

``run`` applies the stages in order. Each one reads what the one before kept
from Parquet files in the shared checkpoint folder, so a failed stage repeats
alone. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import decontaminate, line_dedup, near_dups, tokens, toxicity
from blotter.llm.groups import free_name
from blotter.llm.jobs import rank_file, table
from blotter.session import remove_own, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    score = free_name(docs, "toxicity")
    scored = toxicity.score_toxicity(docs, docs, table(spark, data_dir, "labels"), column=score)
    return scored.where(F.col(score) < 0.5).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document of which nothing is left goes."""
    cut = line_dedup.remove_repeated_chunks(docs)
    left = cut.where((F.col("removed_lines") == 0) | (F.trim("text") != "")).drop("removed_lines")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its five-word shingles."""
    return near_dups.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.decontaminate(docs, table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, their number, and whether decoding them gives the text back."""
    coded = tokens.encode_checked(docs.select("doc_id", "lang", "source", "text"), rank_file())
    return coded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", "restores_text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder and return the encoded corpus.

    The table of a stage is deleted once the next one is written.
    """
    docs, last = table(spark, data_dir, "documents"), None
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if last:
            remove_own(spark, last)
        last = path
    return docs
