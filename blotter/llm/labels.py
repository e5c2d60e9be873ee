"""Labelled documents for training text classifiers: a bounded sample, chosen by a hash of the id."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from blotter.llm.texts import slices


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Documents kept out of training: the CRC-32 of the id as text is a multiple of ``folds`` (null counts as empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == 0


def trained(docs: DataFrame, labels: DataFrame, label: str, most: int, train: Callable[[list[tuple[str, int]], float], Any]) -> Any:
    """The model that ``train`` fits to up to ``most`` labelled texts, half of them of each label where there are enough.

    Only labels 0 and 1 of documents outside the held-out fold count. The
    sample is the ids with the smallest hashes, so it doesn't depend on the
    order or partitioning of the tables. Rows without a text are left out.
    ``train`` runs in one task, since the sample is bounded, and also gets the
    correction from the log-odds of the balanced sample to those of all
    labelled documents. Only the model reaches the driver. Without any usable
    label the model is what ``train`` makes of no examples.
    """
    known = labels.where(~is_held_out(F.col("doc_id"))).select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    known = known.dropDuplicates(["doc_id"])
    by_hash = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2) for value in (0, 1)]
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.length("text") > 0)
    sample = texts.join(F.broadcast(by_hash[0].unionByName(by_hash[1])), "doc_id").select("doc_id", "text", "label")
    every = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}

    def run(batches):
        rows = sorted((r["doc_id"], r["text"], r["label"]) for batch in batches for r in batch.to_pylist())
        ones = sum(y for _, _, y in rows)
        correction = math.log(every[1] / every[0]) - math.log(ones / (len(rows) - ones)) if 0 < ones < len(rows) else 0.0
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(train([(t, y) for _, t, y in rows], correction))], pa.binary())})

    found = sample.repartition(1).mapInArrow(run, "model binary").first() if every else None
    return pickle.loads(found["model"]) if found else train([], 0.0)


def with_scores(docs: DataFrame, start, text: str = "text", column: str = "score") -> DataFrame:
    """Add a score of every whole text; ``start()`` returns, once per task, the function from an Arrow array of texts to scores."""
    docs = docs.drop(column)

    def run(batches):
        score = start()
        for batch in batches:
            for part in slices(batch, text):
                values = pa.array(score(part.column(text)), pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, values], names=[*part.schema.names, column])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(column, DoubleType())]))
