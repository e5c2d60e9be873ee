"""Spark session helpers for local runs and tests.

On a cluster the session comes from the platform; jobs only read settings
from it (for example ``spark.checkpoint.dir``) and never assume a local path.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "blotter") -> SparkSession:
    """A local session tuned for small inputs: AQE on, UI off, few shuffle partitions."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared folder; a machine-local
    folder would lose data with its executor. Only a local-mode session
    without the setting (a laptop run or a test) gets a fresh folder of its
    own, recorded in the setting.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example on HDFS or object storage)")
        conf = tempfile.mkdtemp(prefix="blotter-ckpt-")
        spark.conf.set("spark.checkpoint.dir", conf)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(conf)
    return conf


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for intermediate tables of this job."""
    return os.path.join(checkpoint_dir(spark), name)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a table that the calling job itself wrote under ``scratch_path``; works on every file system Spark can write to."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def read_if_exists(spark: SparkSession, path: str):
    """The Parquet table at ``path``, or None if there is no such path; any other read error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def broadcast_if_small(df, max_rows: int):
    """Broadcast ``df`` only when a count proves it holds at most ``max_rows`` rows.

    The table is checkpointed first (it is expected to be small), so the
    count and the join read the same materialised rows; a larger table is
    returned as is and joined with a shuffle.
    """
    from pyspark.sql import functions as F

    checkpoint_dir(df.sparkSession)
    small = df.checkpoint()
    return F.broadcast(small) if small.count() <= max_rows else small


#: So many repeated keys are sent to every executor at most (about 100 MB); more are joined with a shuffle.
REPEATED_KEYS = 2_000_000


def split_repeated(rows, key: str = "id"):
    """The rows whose ``key`` occurs once, and all others (those without a key included).

    Only the keys are counted, so that of a wide table no more than the
    repeated rows need to be grouped or sorted afterwards.
    """
    from pyspark.sql import functions as F

    again = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key, F.lit(True).alias("_again"))
    marked = rows.join(broadcast_if_small(again, REPEATED_KEYS), key, "left")
    repeated = F.col("_again").isNotNull() | F.col(key).isNull()
    return marked.where(~repeated).select(*rows.columns), marked.where(repeated).select(*rows.columns)


def stored(rows, name: str):
    """Write ``rows`` once to a fresh table under the shared checkpoint folder and read them back.

    For results that several later steps use: a lost executor then repeats at
    most the step it was running, and Spark plans by the table's real size.
    """
    path = scratch_path(rows.sparkSession, f"{name}-{uuid.uuid4().hex}")
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
