"""Current-state maintenance of the raw incident table: exports, change feed, history.

All merges are keyed by incident id and written as grouped ``max`` over a
struct whose leading fields encode the precedence rule (update time, source,
file, line, row text). Spark aggregates such a ``max`` partially before the
shuffle, so an id with many candidate rows never needs one task to hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import columns as C
from blotter.session import split_repeated
from blotter.sources.tables import RAW_COLUMNS

KINDS = ("update", "delete")
CHANGED_COLUMNS = [
    "primary_type", "description", "iucr", "arrest", "domestic", "location_description",
    "beat", "district", "latitude", "longitude",
]


def _update_ts(col: str = "updated_on") -> Column:
    return C.parse_us_time(col)


def merge_current(raw: DataFrame, exports: DataFrame | None = None) -> DataFrame:
    """One current row per id from the raw rows and, optionally, parsed export rows.

    Precedence: latest ``updated_on``; then export rows over stored rows, the
    later file, the higher line; then the greatest row text (nulls first).
    Exact duplicate stored rows count once, which a ``max`` does by nature.
    Only ids with several rows are grouped.
    """
    base = raw.select(*RAW_COLUMNS).select(
        "*", F.lit(0).alias("_src"), F.lit(None).cast("string").alias("_file"), F.lit(None).cast("int").alias("_line")
    )
    cands = base
    if exports is not None:
        ex = exports.select(*RAW_COLUMNS, F.lit(1).alias("_src"), F.col("file_name").alias("_file"), F.col("line_no").alias("_line"))
        cands = base.unionByName(ex)
    key = F.struct(
        _update_ts().alias("_u"), F.col("_src"), F.col("_file"), F.col("_line"),
        C.row_text(RAW_COLUMNS).alias("_t"), F.struct(*RAW_COLUMNS).alias("_r"),
    )
    single, repeated = split_repeated(cands)
    best = repeated.groupBy("id").agg(F.max(key).alias("_m"))
    return single.select(*RAW_COLUMNS).unionByName(best.select("_m._r.*"))


def normalized_changes(revisions: DataFrame) -> DataFrame:
    """Distinct changes (repeated deliveries collapse) with the kind trimmed and lower-cased."""
    return revisions.dropDuplicates(["change_id"]).withColumn("kind", F.lower(C.strip_ws("change_kind")))


def applicable_changes(base: DataFrame, revisions: DataFrame) -> DataFrame:
    """Update and delete changes of known ids that happened after the base row's update time."""
    ch = normalized_changes(revisions).where(F.col("kind").isin(*KINDS))
    keys = base.select("id", _update_ts().alias("_base_u"))
    x = ch.join(keys, "id")
    return x.where(F.col("_base_u").isNull() | (F.col("changed_at") > F.col("_base_u")))


def apply_incident_revisions(raw: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply the latest applicable change per id: updates overwrite, deletes remove."""
    base = merge_current(raw)
    ch = applicable_changes(base, revisions)
    decisive = ch.groupBy("id").agg(
        F.max(F.struct("changed_at", "change_id", "kind", *CHANGED_COLUMNS)).alias("_c")
    )
    x = base.join(decisive, "id", "left")
    upd = F.col("_c.kind") == "update"
    x = x.where(F.col("_c").isNull() | upd)
    cols = []
    for c in RAW_COLUMNS:
        if c in CHANGED_COLUMNS:
            cols.append(F.when(upd, F.col(f"_c.{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_on":
            cols.append(F.when(upd, C.format_us_time(F.col("_c.changed_at"))).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return x.select(*cols)


VERSION_VALUES = ["primary_type", "arrest", "district"]


def incident_version_history(raw: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every version of every incident with its validity interval and deletion flag.

    The values in force after a delete are those of the version before it;
    they are carried forward as a struct that is NULL only on delete versions,
    so an update that sets a value to NULL still counts.

    Versions are numbered day by day: a day's versions of an incident are
    ordered together, and each day adds what the days before it hold (number
    of versions, values in force) and where the next one begins. An incident
    with very many changes is therefore spread over as many tasks as it has
    days. Incidents without changes need no ordering at all.
    """
    base = merge_current(raw)
    changes = applicable_changes(base, revisions)
    first = base.select(
        "id", _update_ts().alias("valid_from"), F.lit(-1).cast("long").alias("_cid"), F.lit(False).alias("is_deleted"),
        F.struct(*VERSION_VALUES).alias("_vals"), F.lit(None).cast("date").alias("_day"),
    )
    later = changes.select(
        "id", F.col("changed_at").alias("valid_from"), F.col("change_id").alias("_cid"), (F.col("kind") == "delete").alias("is_deleted"),
        F.when(F.col("kind") == "update", F.struct(*VERSION_VALUES)).alias("_vals"), F.to_date("changed_at").alias("_day"),
    )
    changed = later.select("id").distinct()
    only = first.join(changed, "id", "left_anti").select("id", F.lit(0).alias("version"), "valid_from", F.lit(None).cast("timestamp_ntz").alias("valid_to"), "is_deleted", "_vals.*")

    versions = first.join(changed, "id", "left_semi").unionByName(later)
    order = [F.col("_cid") >= 0, F.col("valid_from"), F.col("_cid")]
    place = F.struct(order[0].alias("a"), order[1].alias("b"), order[2].alias("c"))
    days = versions.groupBy("id", "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.min(place)["b"].alias("_begins"), F.max(F.when(F.col("_vals").isNotNull(), F.struct(place.alias("p"), "_vals")))["_vals"].alias("_last"))
    by_day = Window.partitionBy("id").orderBy(F.col("_day").asc_nulls_first())
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        F.col("id").alias("_id"), F.col("_day").alias("_on"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.last("_last", ignorenulls=True).over(earlier).alias("_carried"), F.lead("_begins").over(by_day).alias("_next"))
    in_day = Window.partitionBy("id", "_day").orderBy(*order)
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = versions.join(days, (F.col("id") == F.col("_id")) & F.col("_day").eqNullSafe(F.col("_on"))).withColumns({
        "version": (F.col("_before") + F.row_number().over(in_day) - 1).cast("int"),
        "valid_to": F.coalesce(F.lead("valid_from").over(in_day), F.col("_next")),
        "_now": F.coalesce(F.last("_vals", ignorenulls=True).over(so_far), F.col("_carried")),
    })
    return only.unionByName(found.select("id", "version", "valid_from", "valid_to", "is_deleted", "_now.*"))


def revision_late_arrivals(revisions: DataFrame) -> DataFrame:
    """Per arrival day: changes received, those over a day late, and the longest delay in seconds."""
    ch = revisions.dropDuplicates(["change_id"])
    secs = seconds_between(F.col("changed_at"), F.col("received_at"))
    g = ch.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(secs > 86400).alias("late_changes"),
        F.max(F.floor(secs)).cast("bigint").alias("max_delay_seconds"),
    )
    return g.orderBy("received_date")


def seconds_between(lo: Column, hi: Column) -> Column:
    """Exact seconds (with microseconds) from ``lo`` to ``hi``, independent of any time zone."""

    def secs(t: Column) -> Column:
        return F.hour(t) * 3600 + F.minute(t) * 60 + F.extract(F.lit("SECOND"), t)

    return F.datediff(F.to_date(hi), F.to_date(lo)).cast("decimal(20,0)") * 86400 + secs(hi) - secs(lo)


def revision_anomalies(raw: DataFrame, revisions: DataFrame) -> DataFrame:
    """Changes with a problem: repeated delivery, unknown incident, unknown kind, timestamp tie."""
    per = revisions.groupBy("change_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("id").alias("id"), F.first("change_kind").alias("change_kind"),
        F.first("changed_at").alias("changed_at"),
    )
    ids = raw.select("id").distinct().withColumn("_known", F.lit(True))
    ties = per.groupBy("id", "changed_at").agg(F.count(F.lit(1)).alias("_same"))
    x = per.join(ids, "id", "left").join(ties, ["id", "changed_at"], "left")
    kind = F.lower(C.strip_ws("change_kind"))
    reasons = F.array(
        F.when(F.col("_copies") > 1, F.lit("duplicate_delivery")),
        F.when(F.col("_known").isNull(), F.lit("orphan")),
        F.when(~kind.isin(*KINDS), F.lit("unknown_kind")),
        F.when(F.col("_same") > 1, F.lit("timestamp_tie")),
    )
    out = x.select("change_id", "id", F.array_sort(F.filter(reasons, lambda r: r.isNotNull())).alias("reasons"))
    return out.where(F.size("reasons") > 0)


def export_upsert_classification(raw: DataFrame, exports: DataFrame) -> DataFrame:
    """Each valid export row as 'new', 'changed' or 'unchanged' against the stored rows.

    Only stored rows whose id occurs in the exports are compared: a semi-join
    on the (much smaller) set of exported ids comes first, so the full table
    is never deduplicated or joined on all columns.
    """
    export_ids = exports.select("id").distinct()
    stored = raw.select(*RAW_COLUMNS).join(export_ids, "id", "left_semi").dropDuplicates()
    ids = stored.select("id").distinct().withColumn("_known", F.lit(True))
    same = exports.join(stored, [exports[c].eqNullSafe(stored[c]) for c in RAW_COLUMNS], "left_semi").select(
        "file_name", "line_no", F.lit(True).alias("_same")
    )
    x = exports.select("file_name", "line_no", "id").join(ids, "id", "left").join(same, ["file_name", "line_no"], "left")
    status = F.when(F.col("_known").isNull(), "new").when(F.col("_same"), "unchanged").otherwise("changed")
    return x.select("file_name", "line_no", "id", status.alias("status"))
