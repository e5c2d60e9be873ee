"""Checks of incident rows against the reference lists (offense codes, patrol beats)
and per-beat and per-district early-warning measures.

The reference lists are fixed-size tables, so they are broadcast; the
incident side is always reduced by a grouped aggregate before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def offense_code_reconciliation(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Each reported (code, type) pair against the code list, with a status."""
    pairs = raw.groupBy("iucr", "primary_type").agg(F.count(F.lit(1)).alias("n"))
    c = F.broadcast(codes.select(F.col("iucr").alias("_code"), F.col("primary_type").alias("_ctype"), F.col("active").alias("_active")))
    direct = pairs.join(c, F.col("iucr") == F.col("_code"), "left")
    padded_code = F.when(F.length("iucr") < 4, F.lpad("iucr", 4, "0")).otherwise(F.col("iucr"))
    c2 = F.broadcast(codes.select(F.col("iucr").alias("_pcode"), F.col("primary_type").alias("_ptype"), F.col("active").alias("_pactive")))
    both = direct.join(c2, F.col("_code").isNull() & (padded_code == F.col("_pcode")), "left")
    matched = F.coalesce(F.col("_code"), F.col("_pcode"))
    mtype = F.coalesce(F.col("_ctype"), F.col("_ptype"))
    mactive = F.coalesce(F.col("_active"), F.col("_pactive"))
    norm_type = F.upper(F.regexp_replace(F.col("primary_type"), r"^\s+|\s+$", ""))
    status = (
        F.when(matched.isNull(), "unknown_code")
        .when(F.col("primary_type").isNull() | (norm_type != mtype), "type_mismatch")
        .when(~mactive, "inactive_code")
        .when(F.col("_code").isNull(), "padded_code")
        .otherwise("ok")
    )
    return both.select("iucr", "primary_type", "n", matched.alias("matched_code"), status.alias("status"))


def beat_district_consistency(clean: DataFrame, beats: DataFrame) -> DataFrame:
    """Each reported (district, beat) pair checked against the beat list."""
    g = clean.where(F.col("beat") > 0).groupBy("district", "beat").agg(F.count(F.lit(1)).alias("n"))
    b = F.broadcast(beats.select("beat", F.col("district").alias("listed_district")))
    x = g.join(b, "beat", "left")
    status = F.when(F.col("listed_district").isNull(), "unknown_beat").when(F.col("listed_district") != F.col("district"), "district_mismatch").otherwise("ok")
    return x.select("district", "beat", "n", "listed_district", status.alias("status"))


def beat_incident_density(star_rows: DataFrame, beats: DataFrame) -> DataFrame:
    """Incidents per square kilometre for every listed beat and every star-row year, zeros included."""
    years = star_rows.agg(F.sort_array(F.collect_set(F.year("date"))).alias("_years"))
    grid = beats.select("beat", "district", "area_km2").crossJoin(F.broadcast(years)).select(
        "beat", "district", "area_km2", F.explode("_years").alias("year")
    )
    counts = star_rows.groupBy("beat", F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("incidents"))
    x = grid.join(counts, ["beat", "year"], "left").withColumn("incidents", F.coalesce("incidents", F.lit(0)).cast("bigint"))
    return x.select("beat", F.col("year").cast("int"), "district", "incidents", (F.col("incidents") / F.col("area_km2")).alias("per_km2"))


def district_daily_anomalies(star_rows: DataFrame, threshold: float = 3.0, history: int = 28) -> DataFrame:
    """District days whose count is at least ``threshold`` deviations above the previous ``history`` days.

    Counts are gap-filled per district (zero days included); the baseline is
    a trailing window over one row per district and day.
    """
    rows = star_rows.where(F.col("district") > 0)
    counts = rows.groupBy("district", F.to_date("date").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    span = counts.groupBy("district").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    days = span.select("district", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    daily = days.join(counts, ["district", "date"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("district").orderBy("date").rowsBetween(-history, -1)
    daily = daily.withColumns({
        "_cnt": F.count("n").over(w),
        "baseline_mean": F.avg("n").over(w),
        "baseline_std": F.stddev_samp("n").over(w),
    })
    out = daily.where((F.col("_cnt") == history) & (F.col("baseline_std") > 0))
    out = out.withColumn("z", (F.col("n") - F.col("baseline_mean")) / F.col("baseline_std"))
    return out.where(F.col("z") >= threshold).select("district", "date", "n", "baseline_mean", "baseline_std", "z").orderBy("district", "date")
