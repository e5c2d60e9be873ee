"""Structured Streaming jobs over the incident change feed.

``start_revision_merge`` keeps a current-state incident table up to date as
change files arrive; ``start_activity_windows`` maintains hourly change
counts per kind with a seven-day lateness bound. Both read files with a
declared schema, keep progress in a durable checkpoint and write each
micro-batch idempotently, so a restart (or a replayed batch) never loses or
double-applies a change.

The current-state table is partitioned by a hash bucket of the incident id. A
micro-batch reads only the buckets of the ids it changes and merges these ids with its
decisive changes. It adds the new state of the incidents that changed, and no
others, to ``incident_updates``; readers take the newest state of each id. Each
batch is released in one step (see ``sources.releases``), so a
stop at any point leaves the table as it was before the batch.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions import columns as C
from blotter.operators import revisions as rev
from blotter.session import broadcast_if_small, split_repeated
from blotter.sources.releases import Release, Store
from blotter.sources.tables import RAW_COLUMNS, REVISION_SCHEMA

BUCKETS = 64
SMALL_BATCH = 1_000_000
STATE_COLUMNS = RAW_COLUMNS + ["_base_u", "_applied_at", "_applied_cid", "_deleted", "bucket"]
CURRENT_COLUMNS = ["id"] + rev.CHANGED_COLUMNS + ["updated_on"]


def _bucket(buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")


def initialize_state(base: DataFrame, root: str, buckets: int = BUCKETS) -> None:
    """Start the store under ``root`` with the current-state table (one row per id) unless it has one."""
    release = Release(base.sparkSession, root)
    if "incidents" in release.before:
        return
    state = base.select(
        *RAW_COLUMNS, C.parse_us_time("updated_on").alias("_base_u"),
        F.lit(None).cast("timestamp_ntz").alias("_applied_at"), F.lit(None).cast("bigint").alias("_applied_cid"),
        F.lit(False).alias("_deleted"), _bucket(buckets).alias("bucket"),
    )
    release.write("incidents", state, by="bucket")
    release.publish()


def _states(store: Store) -> DataFrame:
    """Every stored state: one of each incident and one more for each batch that changed it."""
    first = store.read("incidents").select(*STATE_COLUMNS)
    return first.unionByName(store.read("incident_updates")) if "incident_updates" in store else first


def _newest(states: DataFrame) -> DataFrame:
    """The state of each id to which the newest change was applied."""
    best = states.groupBy("id").agg(F.max(F.struct("_applied_at", "_applied_cid", F.struct(*STATE_COLUMNS).alias("_r"))).alias("_m"))
    return best.select("_m._r.*")


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The maintained incidents: one row per id, deleted incidents left out."""
    single, repeated = split_repeated(_states(Store(spark, root)))
    return single.unionByName(_newest(repeated)).where(~F.col("_deleted")).select(*CURRENT_COLUMNS)


def _merge_batch(root: str, buckets: int):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ch = rev.normalized_changes(batch).where(F.col("kind").isin(*rev.KINDS)).withColumn("bucket", _bucket(buckets))
        touched = [r["bucket"] for r in ch.select("bucket").distinct().collect()]  # at most `buckets` values
        if not touched:
            return
        release = Release(spark, root)
        ids = broadcast_if_small(ch.select("id").distinct(), SMALL_BATCH)
        current = _newest(_states(release.before).where(F.col("bucket").isin(touched)).join(ids, "id", "left_semi"))
        cand = ch.join(current.select("id", "_base_u"), "id").where(F.col("_base_u").isNull() | (F.col("changed_at") > F.col("_base_u")))
        dec = cand.groupBy("id").agg(F.max(F.struct("changed_at", "change_id", "kind", *rev.CHANGED_COLUMNS)).alias("_c"))
        newer = (
            F.col("_applied_at").isNull()
            | (F.col("_c.changed_at") > F.col("_applied_at"))
            | ((F.col("_c.changed_at") == F.col("_applied_at")) & (F.col("_c.change_id") > F.col("_applied_cid")))
        )
        x = current.join(dec, "id").where(newer)
        upd = F.col("_c.kind") == "update"
        cols = []
        for c in RAW_COLUMNS:
            if c in rev.CHANGED_COLUMNS:
                cols.append(F.when(upd, F.col(f"_c.{c}")).otherwise(F.col(c)).alias(c))
            elif c == "updated_on":
                cols.append(F.when(upd, C.format_us_time(F.col("_c.changed_at"))).otherwise(F.col(c)).alias(c))
            else:
                cols.append(F.col(c))
        merged = x.select(
            *cols, "_base_u",
            F.col("_c.changed_at").alias("_applied_at"), F.col("_c.change_id").alias("_applied_cid"),
            (F.col("_c.kind") == "delete").alias("_deleted"),
            "bucket",
        )
        release.keep("incidents")
        release.append("incident_updates", merged.select(*STATE_COLUMNS))
        release.publish()

    return merge


def start_revision_merge(
    spark: SparkSession, source_dir: str, root: str, checkpoint: str, max_files_per_trigger: int = 1,
    available_now: bool = True, buckets: int = BUCKETS,
) -> StreamingQuery:
    """Apply change files arriving in ``source_dir`` to the current-state table of the store under ``root``.

    The table must have been initialised with ``initialize_state``. A change
    applies when it happened after the incident's stored update time and is
    newer (by change time, then change id) than the change already applied,
    so late or repeated changes never overwrite newer ones.
    """
    stream = spark.readStream.schema(REVISION_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(_merge_batch(root, buckets)).option(
        "checkpointLocation", os.path.join(checkpoint, "progress")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def countable_changes(changes: DataFrame, lateness_days: int = 7) -> DataFrame:
    """``change_id, window_start, kind`` of changes that arrived within the lateness bound; hours follow the wall clock."""
    late = rev.seconds_between(F.col("changed_at"), F.col("received_at")) > lateness_days * 86400
    hour = F.to_date("changed_at").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour("changed_at"))
    return changes.where(~late).select("change_id", hour.alias("window_start"), F.lower(C.strip_ws("change_kind")).alias("kind"))


def start_activity_windows(
    spark: SparkSession, source_dir: str, result_dir: str, checkpoint: str, max_files_per_trigger: int = 1,
    available_now: bool = True, lateness_days: int = 7,
) -> StreamingQuery:
    """Store what ``activity_windows_table`` counts: the distinct changes of each micro-batch, in a folder per batch.

    A replayed batch replaces its own folder. No watermark drops changes, so
    the counts don't depend on the order in which files arrive.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        countable_changes(batch, lateness_days).dropDuplicates(["change_id"]).write.mode("overwrite").parquet(os.path.join(result_dir, f"batch={batch_id}"))

    stream = spark.readStream.schema(REVISION_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", os.path.join(checkpoint, "progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def activity_windows_table(spark: SparkSession, result_dir: str) -> DataFrame:
    """Hourly counts of distinct changes per kind; a change delivered in several batches counts once."""
    changes = spark.read.parquet(result_dir).dropDuplicates(["change_id"])
    return changes.groupBy("window_start", "kind").agg(F.count(F.lit(1)).alias("changes")).orderBy("window_start", "kind")
