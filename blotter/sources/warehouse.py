"""Warehouse sinks: the star schema as Parquet tables that change together, and JDBC export.

A load writes all tables aside, checks the key rules on what it wrote and only
then switches readers over (see ``releases``). If a rule is violated or the job
stops, the tables stored before stay as they were. A refresh takes over every
fact year whose rows are unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import rules
from blotter.operators import star as so
from blotter.sources.releases import Release, Store

DIMENSIONS = ["dim_date", "dim_time", "dim_crime_type", "dim_location"]
TABLES = [*DIMENSIONS, "fact_incident", "agg_crime_statistics", "agg_hotspots"]
REFRESH_COLUMNS = [
    "incident_id", "case_number", "date_key", "time_key", "crime_type_key", "location_key", "is_arrested",
    "is_domestic", "is_cleared", "is_high_severity", "block", "year",
]


class ConstraintViolation(RuntimeError):
    pass


def _check(star: so.Star) -> None:
    bad = [(r["rule"], r["violations"]) for r in so.star_constraint_check(star).collect() if r["violations"]]
    if bad:
        raise ConstraintViolation(f"star schema rules violated, stored tables stay as they were: {bad}")


def read_star(store: Store) -> so.Star:
    """A stored warehouse; the report view joins the fact to its dimensions."""
    star = so.Star(*[store.read(n) for n in [*DIMENSIONS, "fact_incident", "rejected_facts"]], None)
    star.view = so.star_view(star)
    return star


def _fact_years(facts: DataFrame) -> dict[int, tuple]:
    """Row count and two order-free digests of each year's facts, so that equal years are found without comparing rows."""
    row = F.xxhash64(*REFRESH_COLUMNS)
    found = facts.groupBy("year").agg(F.count(F.lit(1)), F.bit_xor(row), F.sum((row % (1 << 31)) * (row.bitwiseAND(1023) + 1)))
    return {r[0]: tuple(r)[1:] for r in found.collect()}  # bounded by the calendar


def add_star(release: Release, star: so.Star, as_of: str = rules.DEFAULT_AS_OF, changed_years: list[int] | None = None) -> so.Star:
    """Add the star schema, its aggregate tables, the rejected rows and the newest incidents to a release, checked as stored.

    Facts are stored by year; years equal to those of the release before are taken over.
    Name the ``changed_years`` if they are known; otherwise digests of all facts find them.
    """
    stored = [release.write(name, getattr(star, name)) for name in DIMENSIONS]
    if "fact_incident" in release.before:
        years = changed_years
        if years is None:
            old, new = _fact_years(release.before.read("fact_incident")), _fact_years(star.fact_incident)
            years = [y for y in old.keys() | new.keys() if old.get(y) != new.get(y)]
        facts = release.replace_parts("fact_incident", star.fact_incident.where(F.col("year").isin(years)), years)
    else:
        facts = release.write("fact_incident", star.fact_incident, by="year")
    written = so.Star(*stored, facts, release.write("rejected_facts", star.rejected), star.view)
    _check(written)
    if written.view is None:
        # Every fact has a place, as just checked, and of that the aggregates need the key alone.
        written.view = so.star_view(written, places=False)
    release.write("agg_crime_statistics", so.agg_crime_statistics(written, as_of))
    release.write("agg_hotspots", so.agg_hotspots(written, as_of))
    release.write("latest_incidents", so.latest_incidents(written))
    return written


def table_counts(store: Store) -> DataFrame:
    """``table_name, row_count`` of the seven warehouse tables as stored."""
    counts = None
    for name in TABLES:
        row = store.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def write_star(star: so.Star, root: str, as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    """Replace the warehouse stored under ``root``; returns the row counts as stored."""
    release = Release(star.fact_incident.sparkSession, root)
    add_star(release, star, as_of)
    return table_counts(release.publish())


def refresh_star(star: so.Star, root: str, as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    """Bring a stored warehouse to the state ``star``, rewriting only changed fact years; returns the facts as stored."""
    write_star(star, root, as_of)
    return Store(star.fact_incident.sparkSession, root).read("fact_incident")


def write_jdbc(star: so.Star, url: str, properties: dict[str, str], batch_size: int = 5000) -> None:
    """Export the warehouse to a relational database: dimensions first, then facts in batches.

    Spark writes each table with parallel connections, ``batch_size`` rows
    per insert batch; the database connection details come from the caller.
    """
    props = dict(properties, batchsize=str(batch_size))
    for name in DIMENSIONS:
        getattr(star, name).write.jdbc(url, name, mode="overwrite", properties=props)
    star.fact_incident.write.jdbc(url, "fact_incident", mode="overwrite", properties=props)
