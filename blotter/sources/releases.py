"""Tables that change together: write a new release aside, then switch to it in one step.

A store is a folder. Every release writes its tables into a folder of its own
and ends with one small file in ``releases/`` that lists where each table's
files lie. Readers follow the newest list, so they see all tables of one
release or all of the one before. A job that stops half-way leaves no list and
changes nothing; its rerun starts a fresh folder. A release may keep tables, or
single partitions of a table, from the one before without copying them.

The switch is a rename to a name that must not exist yet. Of two jobs that
build on the same release, the second one fails and can be run again. Earlier
releases stay readable; removing old folders is left to the store's owner.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LISTS = "releases"


class ReleaseConflict(RuntimeError):
    """Another job released its tables first."""


def _files(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def _latest(spark: SparkSession, root: str) -> tuple[int, dict]:
    """Number and tables of the newest release; 0 and none for a new store."""
    files, folder = _files(spark, f"{root}/{LISTS}")
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    newest = max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0)
    if not newest:
        return 0, {}
    lines = spark.read.text(f"{root}/{LISTS}/{newest:08d}.json", wholetext=True)
    return newest, json.loads(lines.first()[0])


class Store:
    """The tables of one release. ``tables`` has for each its ``schema``, the column ``by`` which it is partitioned and its ``parts``.

    Parts map a partition's value, or a running number, to a folder below the root.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.number, self.tables = _latest(spark, root)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """A table as this release holds it, whatever is released meanwhile."""
        return _read(self.spark, self.root, self.tables[name])


def _read(spark: SparkSession, root: str, table: dict) -> DataFrame:
    schema = StructType.fromJson(json.loads(table["schema"]))
    if not table["parts"]:
        return spark.createDataFrame([], schema)
    if not table["by"]:
        return spark.read.schema(schema).parquet(*[f"{root}/{folder}" for folder in table["parts"].values()])
    homes: dict[str, list[str]] = {}
    for folder in table["parts"].values():
        homes.setdefault(folder.rsplit("/", 1)[0], []).append(f"{root}/{folder}")
    # A folder for each release that still has partitions in use: at most as many as there are partitions.
    read = [spark.read.schema(schema).option("basePath", f"{root}/{home}").parquet(*folders) for home, folders in homes.items()]
    return reduce(DataFrame.unionByName, read).select(*schema.names)


class Release:
    """A release in the making. Nothing shows before ``publish``."""

    def __init__(self, spark: SparkSession, root: str):
        self.before = Store(spark, root)
        self.spark, self.root, self.tables = spark, root, {}
        self.folder = f"data-{uuid.uuid4().hex}"

    def write(self, name: str, rows: DataFrame, by: str | None = None) -> DataFrame:
        """Store a table, in a folder per value of ``by`` if given, and return it as stored."""
        path = f"{self.folder}/{name}"
        writer = rows.write.partitionBy(by) if by else rows.write
        writer.parquet(f"{self.root}/{path}", compression="zstd")
        parts = self._parts(path) if by else {"0": path}
        self.tables[name] = {"schema": rows.schema.json(), "by": by, "parts": parts}
        return _read(self.spark, self.root, self.tables[name])

    def _parts(self, path: str) -> dict[str, str]:
        files, folder = _files(self.spark, f"{self.root}/{path}")
        names = [f.getPath().getName() for f in files.listStatus(folder) if f.isDirectory()]
        return {n.split("=", 1)[1]: f"{path}/{n}" for n in names}

    def keep(self, name: str) -> DataFrame:
        """Take over a table from the release before as it is."""
        self.tables[name] = self.before.tables[name]
        return self.before.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Take over an unpartitioned table, if there is one, and add rows to it."""
        old = self.before.tables.get(name, {"parts": {}})["parts"]
        self.write(name, rows)
        self.tables[name]["parts"] = {**old, str(len(old)): self.tables[name]["parts"]["0"]}
        return _read(self.spark, self.root, self.tables[name])

    def replace_parts(self, name: str, rows: DataFrame, values: list) -> DataFrame:
        """Take over a partitioned table but for the partitions ``values``, which become ``rows`` (or go, where there are none)."""
        old = self.before.tables[name]
        kept = {value: folder for value, folder in old["parts"].items() if value not in {str(v) for v in values}}
        if values:
            self.write(name, rows, old["by"])
            kept |= self.tables[name]["parts"]
        self.tables[name] = {**old, "parts": kept}
        return _read(self.spark, self.root, self.tables[name])

    def publish(self) -> Store:
        """Switch readers to this release."""
        files, draft = _files(self.spark, f"{self.root}/{self.folder}.json")
        lists = _files(self.spark, f"{self.root}/{LISTS}")[1]
        files.mkdirs(lists)
        out = files.create(draft)
        out.write(json.dumps(self.tables).encode())
        out.close()
        target = _files(self.spark, f"{self.root}/{LISTS}/{self.before.number + 1:08d}.json")[1]
        if files.exists(target) or not files.rename(draft, target):
            raise ReleaseConflict(f"release {self.before.number + 1} of {self.root} exists already; run the job again")
        return Store(self.spark, self.root)
