"""Cleaning and enrichment of raw incident rows.

The steps run in a fixed order because later steps see the output of earlier
ones: rare-type consolidation counts only rows that survived deduplication,
date parsing and the key check, and severity scores the consolidated labels.
Each step is a ``DataFrame -> DataFrame`` function; ``clean_incidents``
chains them into one lazy plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import rules
from blotter.functions import columns as C
from blotter.session import broadcast_if_small, split_repeated
from blotter.sources.tables import RAW_COLUMNS

CLEAN_COLUMNS = RAW_COLUMNS + [
    "month", "month_name", "day", "hour", "day_of_week", "day_name", "is_weekend",
    "quarter", "week_of_year", "time_of_day", "severity_level", "has_valid_coords",
    "is_cleared", "is_high_severity", "location_category",
]
AREA_COLUMNS = ["beat", "district", "ward", "community_area"]
MANY_LABELS = 1_000_000


def drop_exact_duplicates(raw: DataFrame) -> DataFrame:
    """Keep one row of each group of identical rows (all columns equal, nulls equal).

    Copies share their id, so only rows with a repeated id are compared. Spark
    plans this as a partial aggregate before the shuffle, so a group of
    copies, however large, is collapsed map-side and never lands whole on one task.
    """
    single, repeated = split_repeated(raw)
    return single.unionByName(repeated.dropDuplicates())


def parse_timestamps(df: DataFrame, col: str = "date") -> DataFrame:
    """Parse the incident time into ``ts`` and drop rows whose time does not parse.

    As an exploded column the time is parsed once; Spark would copy a plain one into every filter on it.
    """
    return df.select("*", F.explode(F.array(C.parse_incident_time(col))).alias("ts")).where(F.col("ts").isNotNull())


def drop_missing_keys(df: DataFrame, cols: tuple[str, ...] = ("id", "primary_type")) -> DataFrame:
    return df.dropna(subset=list(cols))


def fill_defaults(df: DataFrame) -> DataFrame:
    """Missing arrest and domestic become false; a missing place becomes 'Unknown'."""
    return df.withColumns({
        "arrest": F.coalesce(F.col("arrest"), F.lit(False)),
        "domestic": F.coalesce(F.col("domestic"), F.lit(False)),
        "location_description": F.coalesce(F.col("location_description"), F.lit(rules.UNKNOWN_LOCATION_DESCRIPTION)),
    })


def normalize_labels(df: DataFrame, cols: tuple[str, ...] = ("primary_type", "description")) -> DataFrame:
    """Trim and title-case the offense labels."""
    return df.withColumns({c: C.title_case(c) for c in cols})


def label_counts(df: DataFrame, col: str = "primary_type") -> DataFrame:
    """Row count per normalised label; one small row per label, counted at once. Each spelling is normalised once."""
    spellings = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return broadcast_if_small(spellings.groupBy(C.title_case(col).alias("_label")).agg(F.sum("_n").alias("_label_n")), MANY_LABELS)


def consolidate_rare(df: DataFrame, col: str = "primary_type", min_count: int = rules.RARE_TYPE_MIN_COUNT, counts: DataFrame | None = None) -> DataFrame:
    """Fold labels with fewer than ``min_count`` rows into 'Other Crimes'.

    ``counts`` (as of ``label_counts``) states the rows of each label if ``df`` is only a part of them.

    The counts are known before the join, so the incidents stay where they
    are unless there are very many labels.
    """
    counts = label_counts(df, col) if counts is None else counts
    joined = df.join(counts, F.col(col).eqNullSafe(F.col("_label")), "left")
    return joined.withColumn(
        col, F.when(F.col("_label_n") < min_count, F.lit(rules.RARE_TYPE_LABEL)).otherwise(F.col(col))
    ).drop("_label", "_label_n")


def add_severity(df: DataFrame, col: str = "primary_type") -> DataFrame:
    return df.withColumn("severity_level", C.severity(col))


def flag_valid_coords(df: DataFrame, bbox: dict | None = None) -> DataFrame:
    return df.withColumn("has_valid_coords", C.in_bbox("latitude", "longitude", bbox))


def coerce_area_codes(df: DataFrame, cols: list[str] = AREA_COLUMNS) -> DataFrame:
    """Area codes as integers; missing or junk text becomes 0."""
    return df.withColumns({c: F.coalesce(C.area_code(c), F.lit(0)) for c in cols})


def add_outcome_flags(df: DataFrame, high: int = rules.HIGH_SEVERITY_MIN) -> DataFrame:
    return df.withColumns({
        "is_cleared": F.col("arrest").cast("int"),
        "is_high_severity": (F.col("severity_level") >= high).cast("int"),
    })


def categorize_location(df: DataFrame) -> DataFrame:
    return df.withColumn("location_category", C.location_category("location_description"))


def add_calendar_features(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.withColumns(C.calendar_columns(ts))


def prepared_rows(raw: DataFrame, unique: bool = False) -> DataFrame:
    """Steps 1 to 4: distinct rows with a parsed time, both keys and filled flags. ``unique``: ``raw`` has one row per id."""
    return fill_defaults(drop_missing_keys(parse_timestamps(raw if unique else drop_exact_duplicates(raw))))


def clean_incidents(raw: DataFrame, min_count: int = rules.RARE_TYPE_MIN_COUNT, bbox: dict | None = None, counts: DataFrame | None = None,
                    unique: bool = False) -> DataFrame:
    """The whole cleaning job, ending in the clean column order.

    ``date`` becomes the parsed zone-less timestamp and ``year`` the parsed
    year; every other raw column passes through unchanged. Repeated ids and
    the rows of each label are counted at once, the rest is one lazy plan.
    """
    df = prepared_rows(raw, unique)
    counts = label_counts(df) if counts is None else counts
    df = normalize_labels(df)
    df = consolidate_rare(df, min_count=min_count, counts=counts)
    df = add_severity(df)
    df = flag_valid_coords(df, bbox)
    df = coerce_area_codes(df)
    df = add_outcome_flags(df)
    df = categorize_location(df)
    df = add_calendar_features(df)
    return df.withColumn("date", F.col("ts")).select(*CLEAN_COLUMNS)


def calendar_features(raw: DataFrame) -> DataFrame:
    """Parsed time and calendar parts for every distinct (id, date) pair that parses."""
    df = raw.select("id", "date").dropDuplicates().withColumn("ts", C.parse_incident_time("date"))
    df = df.where(F.col("ts").isNotNull()).withColumns(C.calendar_columns("ts"))
    return df.select(
        "id", "date", "ts", "year", "month", "month_name", "day", "hour", "day_of_week",
        "day_name", "is_weekend", "quarter", "week_of_year", "time_of_day",
    )


def normalize_offense_labels(raw: DataFrame, min_count: int = rules.RARE_TYPE_MIN_COUNT) -> DataFrame:
    """Each raw offense spelling with its normalised label, label count and final label."""
    pop = prepared_rows(raw).select(F.col("primary_type").alias("raw_type"))
    per_raw = pop.groupBy("raw_type").agg(F.count(F.lit(1)).alias("_n")).withColumn("normalized", C.title_case("raw_type"))
    per_label = per_raw.groupBy("normalized").agg(F.sum("_n").alias("n"))
    out = per_raw.join(per_label, "normalized")
    return out.select(
        "raw_type", "normalized", "n",
        F.when(F.col("n") < min_count, F.lit(rules.RARE_TYPE_LABEL)).otherwise(F.col("normalized")).alias("final_label"),
    )


def severity_by_type(clean: DataFrame) -> DataFrame:
    """Severity, high-severity flag and offense category of each final label."""
    labels = clean.select("primary_type").distinct()
    return labels.select(
        "primary_type",
        C.severity("primary_type").alias("severity_level"),
        (C.severity("primary_type") >= rules.HIGH_SEVERITY_MIN).cast("int").alias("is_high_severity"),
        C.offense_category("primary_type").alias("offense_category"),
    )


def categorize_locations(clean: DataFrame) -> DataFrame:
    """Each distinct place description of the clean rows with its category."""
    return clean.select("location_description").distinct().select(
        "location_description", C.location_category("location_description").alias("location_category")
    )


def geo_subset(clean: DataFrame) -> DataFrame:
    """Clean rows with valid coordinates, all columns, repeats kept."""
    return clean.where(F.col("has_valid_coords"))


def cleaning_audit(raw: DataFrame, bbox: dict | None = None) -> DataFrame:
    """Rows removed per cleaning step and coordinate quality of the kept rows, in one row.

    Identical raw rows are grouped first (with their multiplicity), so one
    aggregation pass over the grouped rows yields every count.
    """
    grouped = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    parsed = C.parse_incident_time("date").isNotNull()
    keys = F.col("id").isNotNull() & F.col("primary_type").isNotNull()
    kept = parsed & keys
    has_both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    valid = C.in_bbox("latitude", "longitude", bbox)
    agg = grouped.agg(
        F.sum("_copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(~parsed).alias("bad_dates_removed"),
        F.count_if(parsed & ~keys).alias("missing_keys_removed"),
        F.count_if(kept).alias("clean_rows"),
        F.count_if(kept & ~has_both).alias("no_coords"),
        F.count_if(kept & has_both & ~valid).alias("out_of_box"),
        F.count_if(kept & valid).alias("valid_coords"),
    )
    return agg.select(
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        (F.coalesce(F.col("raw_rows"), F.lit(0)) - F.col("_distinct")).cast("bigint").alias("duplicates_removed"),
        "bad_dates_removed", "missing_keys_removed", "clean_rows", "no_coords", "out_of_box", "valid_coords",
    )


def cleaning_summary(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """One-row summary comparing the raw input with the clean table."""
    initial = raw.agg(F.count(F.lit(1)).alias("initial_records"))
    final = clean.agg(
        F.count(F.lit(1)).alias("final_records"),
        F.to_date(F.min("date")).alias("date_from"),
        F.to_date(F.max("date")).alias("date_to"),
        F.sort_array(F.collect_set("year")).alias("years"),
        F.count_distinct("primary_type").alias("crime_types"),
        F.count_distinct(F.when(F.col("district") > 0, F.col("district"))).alias("districts"),
        F.count_if("has_valid_coords").alias("with_coordinates"),
        F.count_if("arrest").alias("arrests"),
        F.count_if("domestic").alias("domestic_cases"),
        F.sum("severity_level").alias("_sev"),
    )
    both = initial.crossJoin(final)
    return both.select(
        "initial_records", "final_records",
        C.half_up_ratio(F.col("final_records"), F.col("initial_records"), scale=1).cast("double").alias("retention_pct"),
        "date_from", "date_to", "years", "crime_types", "districts", "with_coordinates", "arrests", "domestic_cases",
        C.half_up_ratio(F.col("_sev"), F.col("final_records"), scale=2, factor=1).cast("double").alias("avg_severity"),
    )


def _latest_update_key(col: str = "updated_on") -> Column:
    return C.parse_us_time(col)


def dedupe_incident_versions(clean: DataFrame) -> DataFrame:
    """One row per incident id: the version updated last.

    Ties on the update time go to the row whose columns, read as text in
    clean-table order with nulls first, are greatest. Only ids with several
    versions are grouped, by a ``max`` over a struct, which Spark aggregates partially before the
    shuffle, so an id with many versions never needs one task to hold them all.
    """
    cols = clean.columns
    single, repeated = split_repeated(clean)
    best = repeated.groupBy("id").agg(
        F.max(F.struct(_latest_update_key().alias("_u"), C.row_text(cols).alias("_t"), F.struct(*cols).alias("_r"))).alias("_m")
    )
    return single.unionByName(best.select("_m._r.*"))


def duplicate_id_report(clean: DataFrame) -> DataFrame:
    """Ids found on more than one clean row, with versions, update range and differing columns."""
    cols = [c for c in clean.columns if c != "id"]
    upd = _latest_update_key()
    n = F.count(F.lit(1))
    aggs = [n.alias("versions"), F.min(upd).alias("first_update"), F.max(upd).alias("last_update")]
    for c in cols:
        # A column differs when some rows are null and others not, or two values differ.
        non_null = F.count(c)
        aggs.append((((non_null > 0) & (non_null < n)) | F.coalesce(F.min(c) != F.max(c), F.lit(False))).alias(f"_d_{c}"))
    g = clean.groupBy("id").agg(*aggs).where(F.col("versions") >= 2)
    names = F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in cols])
    return g.select(
        "id", "versions", "first_update", "last_update",
        F.array_sort(F.filter(names, lambda x: x.isNotNull())).alias("differing_columns"),
    )
