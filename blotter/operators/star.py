"""Star-schema warehouse: load window, four dimensions, the fact table and checks.

Keys are chosen so the fact never has to look a location up:

* ``crime_type_key`` numbers the distinct crime-type tuples in their natural
  order (a window over a table bounded by the number of offense labels);
* ``location_key`` and ``incident_key`` are 64-bit hashes of the row's own
  natural values, so the fact computes them in the same pass as the
  dimension and no fact-sized join is needed. ``star_constraint_check``
  proves the hashes unique before anything is written.

Only the crime-type lookup is a join. Its lookup table has one row per
(type, description) pair; it is materialised and counted, broadcast when the
count is within ``LOOKUP_BROADCAST_ROWS`` and shuffle-joined otherwise
(adaptive execution then splits skewed partitions).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter import rules
from blotter.functions import columns as C
from blotter.session import broadcast_if_small

LOCATION_NATURAL = [
    "district", "ward", "beat", "community_area", "location_description",
    "location_category", "latitude", "longitude", "has_valid_coords",
]
CRIME_TYPE_NATURAL = ["primary_type", "description", "severity_level", "fbi_code", "iucr"]
#: What the warehouse reads of a clean row.
ROW_COLUMNS = [
    "id", "case_number", "date", "arrest", "domestic", "is_cleared", "is_high_severity", "block", *CRIME_TYPE_NATURAL, *LOCATION_NATURAL,
]
FACT_COLUMNS = [
    "incident_key", "incident_id", "case_number", "date_key", "time_key", "crime_type_key",
    "location_key", "is_arrested", "is_domestic", "is_cleared", "is_high_severity", "block",
    "created_date", "updated_date", "year",
]


def _ts(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def load_window(current: DataFrame, as_of: str = rules.DEFAULT_AS_OF, start: str = rules.LOAD_START) -> DataFrame:
    """Rows whose time lies in ``[start, as_of]``, both bounds included.

    The bounds are literals, so the filter is pushed into the Parquet scan of
    a stored clean table (and prunes its ``year`` partitions).
    """
    return current.where((F.col("date") >= _ts(start)) & (F.col("date") <= _ts(as_of)))


def date_key(c: Column) -> Column:
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def dim_date(star_rows: DataFrame) -> DataFrame:
    """Gap-free calendar from the first to the last star-row date.

    The span is bounded by the load window, so the generated calendar stays
    a few thousand rows however large the input is.
    """
    span = star_rows.agg(F.to_date(F.min("date")).alias("lo"), F.to_date(F.max("date")).alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    dow = F.weekday("full_date")
    return days.select(
        date_key(F.col("full_date")).alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.weekofyear("full_date").alias("week"),
        F.dayofmonth("full_date").alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        (dow >= 5).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """The 24 hours with their time-of-day band and patrol shift."""
    h = F.col("id").cast("int")
    return spark.range(24).select(
        (h * 100).alias("time_key"), h.alias("hour"), C.time_of_day(h).alias("time_of_day"), C.shift_period(h).alias("shift_period")
    )


def _cut(c: str, n: int) -> Column:
    return F.substring(F.col(c), 1, n)


def crime_type_tuples(star_rows: DataFrame) -> DataFrame:
    """The stored (cut) crime-type columns of each star row."""
    return star_rows.select(
        _cut("primary_type", 100).alias("primary_type"),
        _cut("description", 255).alias("description"),
        F.col("severity_level"),
        F.coalesce(_cut("fbi_code", 10), F.lit("")).alias("fbi_code"),
        F.coalesce(_cut("iucr", 10), F.lit("")).alias("iucr"),
    )


def dim_crime_type(star_rows: DataFrame) -> DataFrame:
    """Distinct crime-type tuples numbered 1, 2, ... in natural order, with offense category."""
    return number_crime_types(crime_type_tuples(star_rows).distinct())


def number_crime_types(distinct: DataFrame) -> DataFrame:
    order = [F.col(c).asc_nulls_first() for c in CRIME_TYPE_NATURAL]
    keyed = distinct.withColumn("crime_type_key", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return keyed.select("crime_type_key", *CRIME_TYPE_NATURAL, C.offense_category("primary_type").alias("category"))


def location_tuples(star_rows: DataFrame) -> DataFrame:
    """The stored location columns of each star row: cut text, coordinates at 8 decimals."""
    return star_rows.select(*location_columns())


def location_columns() -> list[Column]:
    return [
        F.col("district"), F.col("ward"), F.col("beat"), F.col("community_area"),
        F.coalesce(_cut("location_description", 255), F.lit(rules.UNKNOWN_LOCATION_DESCRIPTION)).alias("location_description"),
        F.coalesce(_cut("location_category", 50), F.lit(rules.OTHER_LOCATION)).alias("location_category"),
        F.col("latitude").cast("decimal(10,8)").alias("latitude"),
        F.col("longitude").cast("decimal(11,8)").alias("longitude"),
        F.col("has_valid_coords"),
    ]


def dim_location(star_rows: DataFrame) -> DataFrame:
    """Distinct location tuples with a 64-bit hash key."""
    distinct = location_tuples(star_rows).distinct()
    return distinct.select(C.null_safe_key(LOCATION_NATURAL).alias("location_key"), *LOCATION_NATURAL)


def crime_type_lookup(dim: DataFrame) -> DataFrame:
    """(type, description) -> largest key, so the lookup can never fan a row out."""
    return dim.groupBy(F.col("primary_type").alias("_lk_type"), F.col("description").alias("_lk_desc")).agg(
        F.max("crime_type_key").alias("crime_type_key")
    )


@dataclass
class Star:
    """The five warehouse tables, the rejected star rows and the joined report view."""

    dim_date: DataFrame
    dim_time: DataFrame
    dim_crime_type: DataFrame
    dim_location: DataFrame
    fact_incident: DataFrame
    rejected: DataFrame
    view: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_time": self.dim_time,
            "dim_crime_type": self.dim_crime_type,
            "dim_location": self.dim_location,
            "fact_incident": self.fact_incident,
        }


LOOKUP_BROADCAST_ROWS = 1_000_000


def _typed_rows(star_rows: DataFrame, dim_ct: DataFrame) -> DataFrame:
    # One row per (type, description) pair: broadcast after a size check, else a shuffle join.
    lookup = broadcast_if_small(crime_type_lookup(dim_ct), LOOKUP_BROADCAST_ROWS)
    cond = F.col("primary_type").eqNullSafe(F.col("_lk_type")) & F.col("description").eqNullSafe(F.col("_lk_desc"))
    return star_rows.join(lookup, cond, "left").drop("_lk_type", "_lk_desc")


def build_star(star_rows: DataFrame, as_of: str = rules.DEFAULT_AS_OF, crime_types: DataFrame | None = None) -> Star:
    """Build dimensions, facts, rejects and the report view from the star rows.

    ``crime_types`` is the crime-type dimension to use if the rows are only a part of the warehouse.

    The report view is the fact joined to its four dimensions. Because every
    dimension attribute is a function of the star row's own values (the
    location key hashes them; the crime type is looked up once), the view is
    produced in the same pass as the fact instead of re-joining the fact to
    its dimensions.
    """
    spark = star_rows.sparkSession
    d_date = dim_date(star_rows)
    d_time = dim_time(spark)
    d_ct = dim_crime_type(star_rows) if crime_types is None else crime_types
    d_loc = dim_location(star_rows)

    typed = _typed_rows(star_rows, d_ct)
    stamp = _ts(as_of)
    loc_cols = location_columns()
    wide = typed.where(F.col("crime_type_key").isNotNull()).select(
        F.xxhash64(F.col("id")).alias("incident_key"),
        F.col("id").cast("string").alias("incident_id"),
        F.coalesce(_cut("case_number", 50), F.lit("")).alias("case_number"),
        date_key(F.col("date")).alias("date_key"),
        (F.hour("date") * 100).alias("time_key"),
        "crime_type_key",
        F.col("arrest").alias("is_arrested"),
        F.col("domestic").alias("is_domestic"),
        (F.col("is_cleared") == 1).alias("is_cleared"),
        (F.col("is_high_severity") == 1).alias("is_high_severity"),
        F.coalesce(_cut("block", 100), F.lit("")).alias("block"),
        stamp.alias("created_date"),
        stamp.alias("updated_date"),
        F.year("date").alias("year"),
        # dimension attributes carried for the report view
        F.to_date("date").alias("full_date"),
        F.hour("date").alias("hour"),
        _cut("primary_type", 100).alias("primary_type"),
        F.col("severity_level"),
        C.offense_category(_cut("primary_type", 100)).alias("category"),
        *loc_cols,
    ).withColumn("location_key", C.null_safe_key(LOCATION_NATURAL))

    fact = wide.select(*FACT_COLUMNS)
    rejected = typed.where(F.col("crime_type_key").isNull()).select(
        F.col("id").cast("string").alias("incident_id"), "primary_type", "description",
        F.lit("crime_type_not_found").alias("reason"),
    )
    view = _with_calendar(wide)
    return Star(d_date, d_time, d_ct, d_loc, fact, rejected, view)


def _with_calendar(df: DataFrame) -> DataFrame:
    dow = F.weekday("full_date")
    return df.withColumns({
        "month": F.month("full_date"),
        "month_name": F.date_format("full_date", "MMMM"),
        "quarter": F.quarter("full_date"),
        "day_of_week": dow,
        "day_name": F.date_format("full_date", "EEEE"),
        "is_weekend": dow >= 5,
        "time_of_day": C.time_of_day("hour"),
        "shift_period": C.shift_period("hour"),
    })


def star_view(star: Star, places: bool = True) -> DataFrame:
    """The report view of a stored warehouse: the fact joined to its four dimensions, or to all but the ``places``.

    Date, time and crime-type dimensions are bounded (load window, 24 hours,
    offense labels) and are broadcast; the location join is left to the
    optimizer because the location dimension grows with the fact.
    """
    f = star.fact_incident
    d = star.dim_date.select("date_key", "full_date", "month", "month_name", "quarter", "day_of_week", "day_name", "is_weekend")
    t = star.dim_time.select("time_key", "hour", "time_of_day", "shift_period")
    ct = star.dim_crime_type.select("crime_type_key", "primary_type", "severity_level", "category")
    view = f.join(F.broadcast(d), "date_key").join(F.broadcast(t), "time_key").join(F.broadcast(ct), "crime_type_key")
    return view.join(star.dim_location, "location_key") if places else view


def rejected_facts(star: Star) -> DataFrame:
    return star.rejected


def star_constraint_check(star: Star) -> DataFrame:
    """Violation counts of every key, uniqueness, not-null and foreign-key rule (0 = holds)."""
    spark = star.fact_incident.sparkSession

    def pk(df: DataFrame, key: str) -> DataFrame:
        g = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        return g.agg(F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("violations"))

    def fk(key: str, dim: DataFrame) -> DataFrame:
        missing = star.fact_incident.select(key).join(dim.select(key).distinct(), key, "left_anti")
        return missing.agg(F.count(F.lit(1)).alias("violations"))

    f = star.fact_incident
    not_null = f.agg(F.count_if(
        F.col("date_key").isNull() | F.col("time_key").isNull() | F.col("crime_type_key").isNull()
        | F.col("location_key").isNull() | F.col("incident_id").isNull()
    ).alias("violations"))
    parts = [
        ("dim_date.pk", pk(star.dim_date, "date_key")),
        ("dim_time.pk", pk(star.dim_time, "time_key")),
        ("dim_crime_type.pk", pk(star.dim_crime_type, "crime_type_key")),
        ("dim_location.pk", pk(star.dim_location, "location_key")),
        ("fact_incident.pk", pk(f, "incident_key")),
        ("fact_incident.incident_id_unique", pk(f.where(F.col("incident_id").isNotNull()), "incident_id")),
        ("fact_incident.not_null", not_null),
        ("fact_incident.fk_date", fk("date_key", star.dim_date)),
        ("fact_incident.fk_time", fk("time_key", star.dim_time)),
        ("fact_incident.fk_crime_type", fk("crime_type_key", star.dim_crime_type)),
        ("fact_incident.fk_location", fk("location_key", star.dim_location)),
    ]
    out = None
    for name, df in parts:
        row = df.select(F.lit(name).alias("rule"), F.col("violations").cast("bigint"))
        out = row if out is None else out.unionByName(row)
    return out


def load_counts(star: Star) -> DataFrame:
    """Row count of each of the five warehouse tables."""
    out = None
    for name, df in star.tables().items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def latest_incidents(star: Star, n: int = 5) -> DataFrame:
    """The newest ``n`` facts by date (then id), joined to all four dimensions.

    The top ``n`` is taken from the fact first (a per-partition top-k and one
    small merge), so the five-table join only touches ``n`` rows.
    """
    f = star.fact_incident
    top = f.orderBy(F.col("date_key").desc(), F.col("incident_id").cast("decimal(20,0)").desc()).limit(n)
    joined = (
        top.join(star.dim_date.select("date_key", "full_date"), "date_key")
        .join(star.dim_time.select("time_key", "time_of_day"), "time_key")
        .join(star.dim_crime_type.select("crime_type_key", "primary_type"), "crime_type_key")
        .join(star.dim_location.select("location_key", "district"), "location_key")
    )
    return joined.select("incident_id", "full_date", "time_of_day", "primary_type", "district").orderBy(
        F.col("full_date").desc(), F.col("incident_id").cast("decimal(20,0)").desc()
    )


def agg_crime_statistics(star: Star, as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    """Daily statistics per crime type and location (materialised aggregate)."""
    v = star.view
    g = v.groupBy("date_key", "crime_type_key", "location_key").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.count_if("is_arrested").alias("arrest_count"),
        F.count_if("is_cleared").alias("_cleared"),
        F.sum("severity_level").alias("_sev"),
    )
    return g.select(
        "date_key", "crime_type_key", "location_key", "incident_count", "arrest_count",
        C.rate_pct(F.col("_cleared"), F.col("incident_count")).alias("clearance_rate"),
        C.half_up_ratio(F.col("_sev"), F.col("incident_count"), factor=1).cast("decimal(5,2)").alias("avg_severity"),
        _ts(as_of).alias("calculated_date"),
    )


def agg_hotspots(star: Star, as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    """Monthly risk per location with High / Medium / Low levels from exact percentiles.

    The percentiles come from the histogram of risk scores (exact, see
    ``exact_percentiles``) and are attached as a one-row broadcast.
    """
    v = star.view
    g = v.groupBy("location_key", F.year("full_date").alias("year"), "month").agg(
        F.count(F.lit(1)).alias("incident_count"), F.sum("severity_level").alias("_sev")
    )
    g = g.withColumn("risk_score", (F.col("incident_count") * C.int_mean(F.col("_sev"), F.col("incident_count"))).cast("decimal(8,2)"))
    p = C.exact_percentiles(g, "risk_score", {"_p90": rules.RISK_HIGH_PERCENTILE, "_p75": rules.RISK_MEDIUM_PERCENTILE})
    out = g.crossJoin(F.broadcast(p))
    level = F.when(F.col("risk_score") > F.col("_p90"), "High").when(F.col("risk_score") > F.col("_p75"), "Medium").otherwise("Low")
    return out.select(
        "location_key", "year", "month", "incident_count", "risk_score", level.alias("risk_level"), _ts(as_of).alias("calculated_date")
    )
