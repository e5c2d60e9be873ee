"""Profile and data-quality checks of the raw incident table, as stored.

Each check is one aggregation pass (partial aggregates per task, one small
merge), reshaped into rows with ``inline`` where the report is long-form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import rules
from blotter.functions import columns as C

AREA_NAMES = {"district": "districts", "ward": "wards", "community_area": "community_areas", "beat": "beats"}


def _area_counts() -> list[Column]:
    """How many codes of each kind of area occur. There are a few hundred at most, so sets of them stay small."""
    return [F.size(F.collect_set(C.area_code(c))).alias(name) for c, name in AREA_NAMES.items()]


def _pct_double(num: Column, den: Column, scale: int = 2) -> Column:
    return C.half_up_ratio(num, den, scale=scale).cast("double")


def column_profile(df: DataFrame) -> DataFrame:
    """Type, non-null and null counts, null percentage and exact distinct count of every column.

    Row and non-null counts come from one aggregate. Distinct counts are one
    small aggregate per column (each scans a single Parquet column and ships
    only that column's distinct values), combined with ``unionByName``; this
    avoids expanding every row once per column, as a single multi-column
    distinct count would.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col("_rows").alias("rows"),
            F.col(f"_nn{i}").alias("non_null"), (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
        )
        for i, f in enumerate(fields)
    ]
    long = counts.select(F.inline(F.array(*entries)))
    distinct = None
    for i, f in enumerate(fields):
        d = df.select(f.name).where(F.col(f.name).isNotNull()).distinct().agg(F.count(F.lit(1)).alias("distinct_values"))
        d = d.select(F.lit(i + 1).alias("position"), "distinct_values")
        distinct = d if distinct is None else distinct.unionByName(d)
    out = long.join(F.broadcast(distinct), "position", "left")
    null_pct = F.when(
        F.col("rows") > 0,
        F.bround((F.col("nulls").cast("decimal(38,0)") * 100) / F.col("rows").cast("decimal(38,0)"), 2).cast("double"),
    )
    return out.select(
        F.col("position").cast("int"), "column_name", "data_type", "rows", "non_null", "nulls",
        null_pct.alias("null_pct"), F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
    ).orderBy("position")


def date_coverage(df: DataFrame, col: str = "date") -> DataFrame:
    """Earliest and latest parsed time, sorted years, whole days between, parsed and unparsed rows."""
    ts = C.parse_incident_time(col)
    g = df.agg(
        F.min(ts).alias("earliest"), F.max(ts).alias("latest"), F.sort_array(F.collect_set(F.year(ts))).alias("years"),
        F.count(ts).alias("parsed_rows"), F.count(F.lit(1)).alias("_n"),
    )
    return g.select(
        "earliest", "latest", F.col("years").cast("array<int>"),
        C.whole_days_between(F.col("earliest"), F.col("latest")).alias("elapsed_days"),
        "parsed_rows", (F.col("_n") - F.col("parsed_rows")).alias("unparsed_rows"),
    )


def top_values(df: DataFrame, col: str = "primary_type", k: int = 15) -> DataFrame:
    """The ``k`` most frequent non-null values with their share of all rows."""
    total = F.broadcast(df.agg(F.count(F.lit(1)).alias("_total")))
    g = df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    top = g.orderBy(F.col("n").desc(), F.col("value")).limit(k)
    from pyspark.sql import Window

    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("value"))).cast("int"))
    return ranked.crossJoin(total).select("rank", "value", "n", _pct_double(F.col("n"), F.col("_total")).alias("pct")).orderBy("rank")


def geo_coverage(df: DataFrame) -> DataFrame:
    g = df.agg(*_area_counts(), F.count("latitude").alias("with_latitude"), F.count(F.lit(1)).alias("_n"))
    return g.select(
        *[F.col(n).cast("bigint") for n in ("districts", "wards", "community_areas", "beats")],
        "with_latitude", _pct_double(F.col("with_latitude"), F.col("_n")).alias("latitude_pct"),
    )


def flag_rates(df: DataFrame, flags: tuple[str, ...] = ("arrest", "domestic")) -> DataFrame:
    g = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(f)).alias(f"_{f}") for f in flags])
    rows = F.array(*[
        F.struct(F.lit(i).alias("_o"), F.lit(f).alias("flag"), F.col(f"_{f}").alias("n"), _pct_double(F.col(f"_{f}"), F.col("_n")).alias("pct"))
        for i, f in enumerate(flags)
    ])
    return g.select(F.inline(rows)).orderBy("_o").drop("_o")


def _completeness_wide(df: DataFrame, cols: list[str]) -> DataFrame:
    g = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(f"_nn_{c}") for c in cols])
    return g.select("_n", *[C.half_up_ratio(F.col(f"_nn_{c}"), F.col("_n")).alias(f"_pct_{c}") for c in cols])


def completeness(df: DataFrame, cols: list[str] = rules.CRITICAL_FIELDS) -> DataFrame:
    """Non-null percentage of each critical field, graded ok / warn / fail."""
    w = _completeness_wide(df, cols)
    rows = F.array(*[F.struct(F.lit(i).alias("_o"), F.lit(c).alias("field"), F.col(f"_pct_{c}").alias("_p")) for i, c in enumerate(cols)])
    long = w.select(F.inline(rows))
    status = F.when(F.col("_p") > rules.COMPLETENESS_OK, "ok").when(F.col("_p") > rules.COMPLETENESS_WARN, "warn").otherwise("fail")
    return long.orderBy("_o").select("field", F.col("_p").cast("double").alias("pct"), status.alias("status"))


def _score(w: DataFrame, cols: list[str]) -> Column:
    total = None
    for c in cols:
        total = F.col(f"_pct_{c}") if total is None else total + F.col(f"_pct_{c}")
    return F.round(total / F.lit(len(cols)), 2).cast("double")


def quality_score(df: DataFrame, cols: list[str] = rules.CRITICAL_FIELDS) -> DataFrame:
    """Unweighted mean of the critical-field completeness percentages."""
    w = _completeness_wide(df, cols)
    return w.select(_score(w, cols).alias("score"))


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows by id (then update time and other columns as text), as stored."""
    tie = ["updated_on", "date", "primary_type", "description", "arrest", "district"]
    order = [F.col("id").asc_nulls_first()] + [F.col(c).cast("string").asc_nulls_first() for c in tie]
    return df.orderBy(*order).limit(n).select("id", "date", "primary_type", "description", "arrest", "district")


def raw_data_check(df: DataFrame) -> DataFrame:
    """The whole raw-file check in one summary row."""
    ts = C.parse_incident_time("date")
    cols = rules.CRITICAL_FIELDS
    g = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min(ts).alias("earliest"), F.max(ts).alias("latest"),
        F.sort_array(F.collect_set(F.year(ts))).alias("years"),
        *_area_counts(),
        F.count("latitude").alias("with_latitude"),
        F.count_if(F.col("arrest")).alias("arrests"),
        F.count_if(F.col("domestic")).alias("domestic"),
        *[F.count(F.col(c)).alias(f"_nn_{c}") for c in cols],
    )
    g = g.select("*", *[C.half_up_ratio(F.col(f"_nn_{c}"), F.col("total_rows")).alias(f"_pct_{c}") for c in cols])
    return g.select(
        "total_rows", F.lit(len(df.columns)).alias("total_columns"), "earliest", "latest",
        F.col("years").cast("array<int>"), C.whole_days_between(F.col("earliest"), F.col("latest")).alias("elapsed_days"),
        *[F.col(n).cast("bigint") for n in ("districts", "wards", "community_areas", "beats")],
        "with_latitude", "arrests", "domestic", _score(g, cols).alias("completeness_score"),
    )
