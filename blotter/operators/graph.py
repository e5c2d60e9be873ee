"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import remove_own, scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``src``, ``dst``); a component is named after its smallest node.

    Each round gives a node the smallest label among its neighbours' and its
    own, then replaces the label by that label's own label, so chains shorten
    by half or more. Ends when no label changes.

    Every round writes its labels to a table in the shared checkpoint folder,
    so a lost executor repeats one round. A checkpointed DataFrame would keep
    Spark's estimate of its size, which joins multiply round by round until
    planning on these numbers takes longer than the work; a table is planned
    by its real size. Tables of earlier rounds are deleted.
    """
    spark = links.sparkSession
    folder = scratch_path(spark, f"components-{uuid.uuid4().hex}")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    ends = F.array(F.struct(F.col("src").alias("node"), F.col("dst").alias("near")), F.struct(F.col("dst").alias("node"), F.col("src").alias("near")))
    both = written(links.where("src <> dst").select(F.explode(ends).alias("e")).select("e.node", "e.near").distinct(), "links")
    labels, turn = written(both.groupBy("node").agg(F.least("node", F.min("near")).alias("label")), "labels-0"), 0
    while True:
        seen = both.join(labels.select(F.col("node").alias("near"), "label"), "near").groupBy("node").agg(F.min("label").alias("_near"))
        step = labels.join(seen, "node").select("node", F.col("label").alias("_old"), F.least("label", "_near").alias("_new"))
        far = labels.select(F.col("node").alias("_new"), F.col("label").alias("_far"))
        labels = written(step.join(far, "_new").select("node", "_old", F.least("_new", "_far").alias("label")), f"labels-{turn + 1}")
        remove_own(spark, f"{folder}/labels-{turn}")
        turn += 1
        if labels.where("label <> _old").isEmpty():
            remove_own(spark, f"{folder}/links")
            return labels.select("node", F.col("label").alias("component"))
