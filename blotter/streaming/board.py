"""A live board of daily incidents per district, corrected as export lines stream in.

The store keeps what each incident now adds to the board: its district, date
and flags, with the precedence of the row they come from. When a newer row of an
incident arrives, the board gets the difference: the old contribution is taken
off its cell and the new one added. A batch adds the contributions that changed,
and no others, to ``contribution_updates``; the newest one of an incident counts.
They are released in one step with the board, so a batch counts once however often
it is replayed, and neither batch size nor the order of arrival changes the board.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions import columns as C
from blotter.operators.revisions import merge_current
from blotter.session import broadcast_if_small
from blotter.sources.export_lines import ingest_export_files
from blotter.sources.releases import Release, Store

BUCKETS = 64
SMALL_BATCH = 1_000_000
LINES = "file_name string, line_no int, line string"
PRECEDENCE = ["updated", "exported", "file_name", "line_no"]
CELL = ["district", "date"]
COUNTS = ["incidents", "arrests", "domestic"]


def _contributions(rows: DataFrame, file_name: Column, line_no: Column, exported: bool, buckets: int) -> DataFrame:
    """``id, bucket`` and ``now``: the precedence of a row and what it adds to the board (date null: nothing)."""
    now = F.struct(
        C.parse_us_time("updated_on").alias("updated"), F.lit(exported).alias("exported"), file_name.cast("string").alias("file_name"), line_no.cast("int").alias("line_no"),
        F.coalesce(C.area_code("district"), F.lit(0)).cast("int").alias("district"), F.to_date(C.parse_incident_time("date")).alias("date"),
        F.coalesce("arrest", F.lit(False)).alias("arrest"), F.coalesce("domestic", F.lit(False)).alias("domestic"),
    )
    return rows.select("id", now.alias("now"), F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int").alias("bucket"))


def _cells(contributions: DataFrame, sign: int = 1) -> DataFrame:
    """What contributions add to each cell, or with a sign of -1 take off it."""
    counts = [F.count(F.lit(1)), F.count_if("now.arrest"), F.count_if("now.domestic")]
    return contributions.where("now.date IS NOT NULL").groupBy("now.district", "now.date").agg(*[(n * sign).alias(c) for n, c in zip(counts, COUNTS)])


def initialize_board(raw: DataFrame, root: str, buckets: int = BUCKETS) -> None:
    """Start a store with the board of stored incident rows, unless it has one."""
    release = Release(raw.sparkSession, root)
    if "board" in release.before:
        return
    none = F.lit(None)
    kept = release.write("contributions", _contributions(merge_current(raw), none, none, False, buckets), by="bucket")
    release.write("board", _cells(kept))
    release.publish()


def _stored(store: Store) -> DataFrame:
    """Every stored contribution: one of each incident and one more for each batch that changed it."""
    first = store.read("contributions").select("id", "now", "bucket")
    return first.unionByName(store.read("contribution_updates")) if "contribution_updates" in store else first


def _correct(root: str, buckets: int):
    def correct(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        rows = ingest_export_files(lines)
        arrived = _contributions(rows, F.col("file_name"), F.col("line_no"), True, buckets).groupBy("id", "bucket").agg(F.max("now").alias("now")).persist()
        touched = [r["bucket"] for r in arrived.select("bucket").distinct().collect()]  # at most ``buckets`` values
        if touched:
            release = Release(spark, root)
            ids = broadcast_if_small(arrived.select("id"), SMALL_BATCH)
            known = _stored(release.before).where(F.col("bucket").isin(touched)).join(ids, "id", "left_semi")
            both = known.withColumn("old", F.col("now")).unionByName(arrived, allowMissingColumns=True)
            newer = both.groupBy("id", "bucket").agg(F.max("now").alias("now"), F.max("old").alias("old")).where(~F.col("now").eqNullSafe(F.col("old"))).persist()
            release.keep("contributions")
            release.append("contribution_updates", newer.select("id", "now", "bucket"))
            changes = _cells(newer.select(F.col("old").alias("now")), -1).unionByName(_cells(newer))
            board = release.before.read("board").unionByName(changes).groupBy(*CELL).agg(*[F.sum(c).alias(c) for c in COUNTS])
            release.write("board", board.where("incidents > 0"))
            release.publish()
            newer.unpersist()
        arrived.unpersist()

    return correct


def start_board(spark: SparkSession, source_dir: str, root: str, checkpoint: str, max_files_per_trigger: int = 1,
                available_now: bool = True, buckets: int = BUCKETS) -> StreamingQuery:
    """Correct the board under ``root`` with export lines (``file_name, line_no, line``) arriving as Parquet files; call ``initialize_board`` first."""
    stream = spark.readStream.schema(LINES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(_correct(root, buckets)).option("checkpointLocation", os.path.join(checkpoint, "board"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def board_table(spark: SparkSession, root: str) -> DataFrame:
    """The board as last released: ``district, date, incidents, arrests, domestic``."""
    return Store(spark, root).read("board").select(*CELL, *COUNTS)
