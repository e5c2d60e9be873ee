"""Carry changed incidents into a stored warehouse without building the facts of the others again.

Two rules of the warehouse look at all rows: offense types with few rows are
folded into one, and crime types are numbered in their natural order. So the
store keeps two short tables that changes can be added to: the clean rows of
each offense type (``type_counts``) and the star rows of each crime type
(``crime_type_counts``). From them follow the types that changes fold or
unfold and the crime types that get another number. Facts are built anew for
changed incidents and for those of such types; in other facts at most the
crime type's number is replaced, and years without any of this stay as stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import rules
from blotter.functions import columns as C
from blotter.operators import clean, star
from blotter.session import broadcast_if_small, stored
from blotter.sources.releases import Release, Store

SMALL_ROWS = 1_000_000
#: So many ids of changed incidents are sent to every executor at most (about 400 MB), so that the other incidents
#: and their facts stay where they are; with more, both tables are joined with a shuffle.
CHANGED_IDS = 8_000_000


def _types(incidents: DataFrame) -> DataFrame:
    return clean.normalize_labels(clean.prepared_rows(incidents, unique=True)).select("primary_type")


def _star_rows(incidents: DataFrame, type_counts: DataFrame, as_of: str) -> DataFrame:
    """Star rows of incidents with one row per id, folded by the given counts. Several tables are built from them, so they are written once."""
    rows = clean.clean_incidents(incidents, counts=type_counts.toDF("_label", "_label_n"), unique=True)
    return stored(star.load_window(rows, as_of=as_of).select(*star.ROW_COLUMNS), "changed-rows")


def _count(*signed: tuple[DataFrame, int]) -> DataFrame:
    """Rows per combination of values: those of positive inputs less those of negative ones. An ``n`` column counts for that many rows."""
    keys = [c for c in signed[0][0].columns if c != "n"]
    parts = [rows.select(*keys, (sign * (F.col("n") if "n" in rows.columns else F.lit(1))).cast("long").alias("n")) for rows, sign in signed]
    return reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(F.sum("n").alias("n")).where("n > 0")


def add_counts(release: Release, incidents: DataFrame, star_rows: DataFrame) -> None:
    """Count the types of all incidents and of the star rows built from them, as the start for later changes."""
    release.write("type_counts", _count((_types(incidents), 1)))
    release.write("crime_type_counts", _count((star.crime_type_tuples(star_rows), 1)))


def can_follow(store: Store, as_of: str) -> bool:
    """Whether changes can be carried into this warehouse: it has the counts and was loaded for the same day."""
    if "type_counts" not in store:
        return False
    loaded = store.read("fact_incident").select(F.col("created_date") == F.lit(as_of).cast("timestamp_ntz")).first()
    return loaded is not None and loaded[0]


def _affected(ids: DataFrame, incidents: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Changed ids, and those of every incident whose type is folded by only one of the two type counts."""
    def rare(counts: str):
        return F.coalesce(F.col(f"{counts}.n"), F.lit(0)) < rules.RARE_TYPE_MIN_COUNT

    turned = old.alias("old").join(new.alias("new"), "primary_type", "full").where(rare("old") != rare("new")).select("primary_type")
    turned = broadcast_if_small(turned, SMALL_ROWS)
    if not turned.isEmpty():
        of_type = incidents.select("id", C.title_case("primary_type").alias("primary_type")).join(turned, "primary_type", "left_semi")
        ids = ids.unionByName(of_type.select("id")).distinct()
    return broadcast_if_small(ids, CHANGED_IDS)


def changed_star(release: Release, ids: DataFrame, incidents: DataFrame, as_of: str) -> tuple[star.Star, str, list[int]]:
    """The warehouse after the incidents ``ids`` changed to what ``incidents`` holds, ``as_of`` and the fact years that differ.

    Both incident tables have one row per id. Dates and places that no fact uses any longer stay in their dimensions.
    """
    before = release.before
    was = before.read("incidents")
    old_types = before.read("type_counts")
    types = release.write("type_counts", _count(
        (old_types, 1), (_types(was.join(ids, "id", "left_semi")), -1), (_types(incidents.join(ids, "id", "left_semi")), 1)))
    ids = _affected(ids, incidents, old_types, types)
    old_rows = _star_rows(was.join(ids, "id", "left_semi"), old_types, as_of)
    rows = _star_rows(incidents.join(ids, "id", "left_semi"), types, as_of)

    tuples = release.write("crime_type_counts", _count(
        (before.read("crime_type_counts"), 1), (star.crime_type_tuples(old_rows), -1), (star.crime_type_tuples(rows), 1)))
    crime_types = star.number_crime_types(tuples.drop("n"))
    fresh = star.build_star(rows, as_of, crime_types)

    old_numbers, numbers = before.read("dim_crime_type").alias("o"), star.crime_type_lookup(crime_types).alias("c")
    renumbered = old_numbers.join(numbers, F.col("o.primary_type").eqNullSafe(F.col("_lk_type")) & F.col("o.description").eqNullSafe(F.col("_lk_desc")))
    renumbered = renumbered.select(F.col("o.crime_type_key"), F.col("c.crime_type_key").alias("_number")).where("crime_type_key <> _number")
    renumbered = broadcast_if_small(renumbered, SMALL_ROWS)

    facts = before.read("fact_incident")
    changed = F.col("incident_id").cast("long") == F.col("id")  # numbers take less memory than text
    years = facts.join(ids, changed, "left_semi").select("year").union(fresh.fact_incident.select("year"))
    years = years.union(facts.join(renumbered, "crime_type_key", "left_semi").select("year")).distinct()
    others = facts.join(ids, changed, "left_anti").join(renumbered, "crime_type_key", "left")
    others = others.withColumn("crime_type_key", F.coalesce("_number", "crime_type_key")).select(*star.FACT_COLUMNS)

    dates = before.read("dim_date").select(F.col("full_date").cast("timestamp_ntz").alias("date")).unionByName(rows.select("date"))
    places = before.read("dim_location")
    found = star.Star(
        star.dim_date(dates), fresh.dim_time, crime_types, places.unionByName(fresh.dim_location.join(places, "location_key", "left_anti")),
        others.unionByName(fresh.fact_incident), before.read("rejected_facts").join(ids, changed, "left_anti").unionByName(fresh.rejected), None)
    return found, as_of, [r["year"] for r in years.collect()]  # bounded by the calendar
