"""Reports for planning patrols: response priority of beats, concentration of places, time until an arrest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter import rules
from blotter.functions import columns as C
from blotter.operators.revisions import applicable_changes, merge_current, seconds_between

SHARES = (25, 50, 80)


def beat_response_priority(star_rows: DataFrame, beats: DataFrame, days: int = 90) -> DataFrame:
    """Listed beats ranked by high-severity incidents per square kilometre in the last ``days`` dates of the data.

    Beats with equal density share a priority. The ranking runs over the
    fixed beat list; incidents are only counted.
    """
    last = star_rows.agg(F.to_date(F.max("date")).alias("_last"))
    recent = star_rows.where("is_high_severity = 1").crossJoin(F.broadcast(last)).where(F.datediff("_last", F.to_date("date")) < days)
    counts = recent.groupBy("beat").agg(F.count(F.lit(1)).alias("incidents"))
    density = F.when(F.col("area_km2") > 0, F.col("incidents") / F.col("area_km2")).alias("per_km2")
    x = beats.select("beat", "district", "area_km2").join(counts, "beat", "left").fillna(0, ["incidents"]).select("*", density)
    priority = F.rank().over(Window.orderBy(F.col("per_km2").desc_nulls_last())).cast("int").alias("priority")
    return x.select("beat", "district", "area_km2", "incidents", "per_km2", priority).orderBy("priority", "beat")


def incident_concentration(star_rows: DataFrame, shares: tuple[int, ...] = SHARES) -> DataFrame:
    """Per year and share: the smallest number of places that hold that percentage of the year's located incidents.

    Places are never sorted. They are first counted by how many incidents they
    have; running sums over these counts, of which a year has few, show where
    the share is reached.
    """
    places = star_rows.where("has_valid_coords").groupBy(F.year("date").alias("year"), "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    alike = places.groupBy("year", "n").agg(F.count(F.lit(1)).alias("m"))
    busier = Window.partitionBy("year").orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, -1)
    year = Window.partitionBy("year")
    x = alike.select(
        "year", "n", "m", F.sum(F.col("n") * F.col("m")).over(year).alias("incidents"), F.sum("m").over(year).alias("places"),
        F.coalesce(F.sum(F.col("n") * F.col("m")).over(busier), F.lit(0)).alias("_held"), F.coalesce(F.sum("m").over(busier), F.lit(0)).alias("_before"),
    ).withColumn("share_pct", F.explode(F.array(*map(F.lit, shares))))
    # In hundredths of an incident, so that a share met exactly is enough.
    missing = F.col("share_pct") * F.col("incidents") - 100 * F.col("_held")
    x = x.where((missing > 0) & (missing <= 100 * F.col("n") * F.col("m")))
    needed = (F.col("_before") + F.ceil(missing / (100 * F.col("n")))).cast("bigint")
    return x.select("year", "share_pct", "incidents", "places", needed.alias("places_needed"), (100 * needed / F.col("places")).alias("places_pct"))


def time_to_clearance(raw: DataFrame, revisions: DataFrame, start: str = rules.LOAD_START, as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    """Per crime type: incidents first recorded without an arrest, those cleared by a later correction, and the median days that took.

    The first correction with an arrest and the last change of each incident
    are grouped extremes, so no task holds all corrections of an incident. The
    median comes from counts per whole day; only the days that hold the middle
    delays are looked at closely.
    """
    base = merge_current(raw)
    changes = applicable_changes(base, revisions).groupBy("id").agg(
        F.min(F.when((F.col("kind") == "update") & F.col("arrest"), F.col("changed_at"))).alias("cleared_at"),
        F.max(F.struct("changed_at", "change_id", "kind"))["kind"].alias("last_kind"),
    )
    at, bound = C.parse_incident_time("date"), lambda t: F.lit(t).cast("timestamp_ntz")
    opened = base.where(F.col("primary_type").isNotNull() & ~F.coalesce("arrest", F.lit(False)) & at.between(bound(start), bound(as_of)))
    opened = opened.select("id", F.upper(C.strip_ws("primary_type")).alias("primary_type"), at.alias("at")).join(changes, "id", "left")
    opened = opened.where(F.coalesce(F.col("last_kind") != "delete", F.lit(True)))
    opened = opened.withColumn("days", seconds_between(F.col("at"), F.col("cleared_at")).cast("double") / 86400)
    counts = opened.groupBy("primary_type").agg(F.count(F.lit(1)).alias("open_incidents"), F.count("days").alias("cleared_later"))
    return counts.join(_medians(opened.where("days IS NOT NULL"), "primary_type", "days"), "primary_type", "left").select(
        "primary_type", "open_incidents", "cleared_later", F.col("median").alias("median_days"))


def _medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key, median``: exact medians, sorting only values that share their whole part with a middle one."""
    rows = rows.select(F.col(key), F.col(value).alias("v"), F.floor(value).alias("whole"))
    per_whole = rows.groupBy(key, "whole").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy(key).orderBy("whole").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("n").over(Window.partitionBy(key))
    per_whole = per_whole.select(key, "whole", "n", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"),
                                 F.floor((total + 1) / 2).alias("low"), F.floor(total / 2 + 1).alias("high"))
    middle = per_whole.where("(before < low AND low <= before + n) OR (before < high AND high <= before + n)")
    place = F.col("before") + F.row_number().over(Window.partitionBy(key, "whole").orderBy("v"))
    placed = rows.join(middle, [key, "whole"]).withColumn("place", place)
    return placed.where("place = low OR place = high").groupBy(key).agg(F.avg("v").alias("median"))
