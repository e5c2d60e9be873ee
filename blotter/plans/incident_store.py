"""Jobs that keep the stored incident table, and the warehouse built from it, up to date.

One store holds the incidents (a row per id, the 22 raw columns), the invalid
export lines, the changes of the last update and all warehouse tables. Every
job releases its tables at once, so incidents, warehouse and reports always
agree, and a job that stopped half-way is simply run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import rules
from blotter.operators import clean, revisions, star
from blotter.plans import star_changes
from blotter.session import broadcast_if_small, stored
from blotter.sources import export_lines, warehouse
from blotter.sources.releases import Release, Store
from blotter.sources.tables import RAW_COLUMNS

REJECTS = ["file_name", "line_no", "reason", "line"]


def _star_rows(incidents: DataFrame, as_of: str, unique: bool = False) -> DataFrame:
    """The star rows of raw incident rows (``unique``: one per id), written once for all tables built from them."""
    rows = clean.clean_incidents(incidents, unique=unique)
    rows = rows if unique else clean.dedupe_incident_versions(rows)
    return stored(star.load_window(rows, as_of=as_of).select(*star.ROW_COLUMNS), "star-rows")


def star_of(incidents: DataFrame, as_of: str = rules.DEFAULT_AS_OF) -> star.Star:
    """The star schema of raw incident rows."""
    return star.build_star(_star_rows(incidents, as_of), as_of=as_of)


def _load_warehouse(release: Release, incidents: DataFrame, as_of: str) -> None:
    """Build all warehouse tables from all incidents, one row per id, with the counts that later changes start from."""
    rows = _star_rows(incidents, as_of, unique=True)
    star_changes.add_counts(release, incidents, rows)
    warehouse.add_star(release, star.build_star(rows, as_of=as_of), as_of)


def create(raw: DataFrame, root: str, as_of: str = rules.DEFAULT_AS_OF) -> Store:
    """Start a store from raw incident rows: the current row of each id and the warehouse built from them."""
    release = Release(raw.sparkSession, root)
    incidents = release.write("incidents", revisions.merge_current(raw))
    release.write("export_rejects", raw.sparkSession.createDataFrame([], "file_name string, line_no int, reason string, line string"))
    _load_warehouse(release, incidents, as_of)
    return release.publish()


def differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """``id, action, changed_columns`` of every id that differs between two incident tables with a row per id."""
    pairs = old.select("id", F.struct(*RAW_COLUMNS).alias("_old")).join(new.select("id", F.struct(*RAW_COLUMNS).alias("_new")), "id", "full")
    names = F.array_compact(F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in RAW_COLUMNS]))
    action = F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNull(), "deleted").when(F.size(names) > 0, "changed")
    return pairs.select("id", action.alias("action"), F.when(action == "changed", names).alias("changed_columns")).where("action IS NOT NULL")


def update(spark: SparkSession, root: str, lines: DataFrame | None = None, changes: DataFrame | None = None, as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    """Merge export lines and a change feed into the stored incidents and refresh the warehouse; returns what changed.

    Exports come first, then the feed, each by its own rules of precedence.
    Only incidents named in either are merged and compared; the others are
    copied without a shuffle, and their facts are taken over. Invalid lines are kept with their reason. If
    nothing changes, no table is touched, so a rerun over the same input
    returns no rows.
    """
    release = Release(spark, root)
    old = release.before.read("incidents")
    exports = export_lines.ingest_export_files(lines) if lines is not None else None
    named = [rows.select("id") for rows in (exports, changes) if rows is not None]
    named = reduce(DataFrame.unionByName, named).distinct() if named else old.select("id").limit(0)
    named = broadcast_if_small(named, star_changes.CHANGED_IDS)
    before = stored(old.join(named, "id", "left_semi"), "named-incidents")
    after = revisions.merge_current(before, exports)
    if changes is not None:
        after = revisions.apply_incident_revisions(after, changes)
    after = release.write("updated_incidents", after)
    found = release.write("last_changes", differences(before, after))

    known = release.before.read("export_rejects")
    rejects = export_lines.export_line_rejects(lines).select(*REJECTS).distinct().join(known, ["file_name", "line_no"], "left_anti") if lines is not None else known.limit(0)
    if found.isEmpty() and rejects.isEmpty():
        return found
    release.append("export_rejects", rejects)
    if found.isEmpty():
        for name in release.before.tables.keys() - release.tables.keys():
            release.keep(name)
    else:
        incidents = release.write("incidents", old.join(named, "id", "left_anti").select(*RAW_COLUMNS).unionByName(after))
        if star_changes.can_follow(release.before, as_of):
            warehouse.add_star(release, *star_changes.changed_star(release, found.select("id"), incidents, as_of))
        else:
            _load_warehouse(release, incidents, as_of)
    del release.tables["updated_incidents"]
    release.publish()
    return found


def ingest(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """Append valid export lines to the raw incident rows of a store, each line once; returns the invalid lines.

    The store's ``raw_incidents`` keep the plain 22 columns. Which lines are
    loaded is recorded in ``loaded_lines``, released together with the rows.
    """
    release = Release(spark, root)
    valid = export_lines.ingest_export_files(lines)
    if "loaded_lines" in release.before:
        valid = valid.join(release.before.read("loaded_lines"), ["file_name", "line_no"], "left_anti")
    for name in release.before.tables:
        release.keep(name)
    release.append("raw_incidents", valid.select(*RAW_COLUMNS))
    release.append("loaded_lines", valid.select("file_name", "line_no"))
    release.publish()
    return export_lines.export_line_rejects(lines)
