"""Exploratory analysis of the clean incident table (no load window, no version dedup).

The charts of an exploratory notebook become the tables behind them: counts
per category, a point-density grid, a seeded sample for drawing, and a
correlation matrix. All are grouped aggregates over the clean rows; fixed
domains (weekdays, time-of-day bands) are tiny literal tables joined in so
absent categories show up as NULL counts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter import rules
from blotter.functions import columns as C

CORRELATION_VARIABLES = ["hour", "day_of_week", "is_weekend", "severity_level", "arrest", "domestic", "is_high_severity"]


def _count() -> Column:
    return F.count(F.lit(1)).alias("n")


def _pct(num: str, den: str = "total_incidents") -> Column:
    return (F.col(num) * 100.0 / F.col(den)).cast("double")


def descriptive_stats(clean: DataFrame) -> DataFrame:
    g = clean.agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.count_if("arrest").alias("arrests"),
        F.count_if("domestic").alias("domestic_cases"),
        F.count_if(F.col("is_high_severity") == 1).alias("high_severity"),
        F.count_if("has_valid_coords").alias("valid_coords"),
        F.min("date").alias("_lo"), F.max("date").alias("_hi"),
        F.count_distinct("district").alias("districts"), F.count_distinct("beat").alias("beats"),
    )
    days = C.whole_days_between(F.col("_lo"), F.col("_hi"))
    return g.select(
        "total_incidents",
        "arrests", _pct("arrests").alias("arrests_pct"),
        "domestic_cases", _pct("domestic_cases").alias("domestic_cases_pct"),
        "high_severity", _pct("high_severity").alias("high_severity_pct"),
        "valid_coords", _pct("valid_coords").alias("valid_coords_pct"),
        days.alias("date_range_days"),
        F.when(days != 0, F.col("total_incidents") / days).cast("double").alias("avg_daily"),
        F.col("districts").cast("bigint"), F.col("beats").cast("bigint"),
    )


def type_distribution(clean: DataFrame, k: int = 10) -> DataFrame:
    top = clean.groupBy("primary_type").agg(_count()).orderBy(F.col("n").desc(), "primary_type").limit(k)
    w = Window.partitionBy()
    return top.withColumn("share_of_top", (F.col("n") * 100.0 / F.sum("n").over(w)).cast("double")).orderBy(
        F.col("n").desc(), "primary_type"
    )


def arrest_rate_by_type(clean: DataFrame, k: int = 10, pick: str = "name") -> DataFrame:
    """Arrest rate of ``k`` types: the first ``k`` by name (default) or the ``k`` busiest."""
    g = clean.groupBy("primary_type").agg(F.count_if("arrest").alias("arrests"), F.count(F.lit(1)).alias("total"))
    order = [F.col("primary_type")] if pick == "name" else [F.col("total").desc(), F.col("primary_type")]
    top = g.orderBy(*order).limit(k)
    return top.withColumn("rate", (F.col("arrests") * 100.0 / F.col("total")).cast("double")).orderBy("rate", "primary_type")


def severity_distribution(clean: DataFrame) -> DataFrame:
    return clean.groupBy("severity_level").agg(_count()).orderBy("severity_level")


def monthly_trend(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.trunc(F.to_date("date"), "month").alias("month_start")).agg(_count()).orderBy("month_start")


def _domain_counts(clean: DataFrame, col: str, domain: list[str]) -> DataFrame:
    spark = clean.sparkSession
    dom = spark.createDataFrame([(i, v) for i, v in enumerate(domain)], f"_o int, {col} string")
    counts = clean.groupBy(col).agg(_count())
    return F.broadcast(dom).join(counts, col, "left").orderBy("_o").select(col, "n")


def weekday_counts(clean: DataFrame) -> DataFrame:
    return _domain_counts(clean, "day_name", rules.WEEKDAY_NAMES)


def hour_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.col("hour").cast("int").alias("hour")).agg(_count()).orderBy("hour")


def time_of_day_counts(clean: DataFrame) -> DataFrame:
    return _domain_counts(clean, "time_of_day", rules.TIME_OF_DAY_ORDER)


def district_counts(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("district") > 0).groupBy("district").agg(_count()).orderBy(F.col("n").desc(), "district")


def location_category_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("location_category").agg(_count()).orderBy(F.col("n").desc(), "location_category")


def _uniform(seed: int, cols: list[str]) -> Column:
    """A deterministic pseudo-random number in [0, 1) from the seed and the row's content."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


SAMPLE_COLUMNS = ["id", "latitude", "longitude", "primary_type", "severity_level"]


def geo_sample(geo: DataFrame, n: int = 50000, seed: int = 42, out_cols: list[str] = SAMPLE_COLUMNS) -> DataFrame:
    """Uniform sample of exactly ``min(n, rows)`` rows without replacement.

    Each row draws a key from the seed and its own content, so the sample does
    not depend on partitioning or row order; the rows with the ``n`` smallest
    keys are kept. A key threshold chosen from the row count first discards
    all but slightly more than ``n`` rows on the executors, so the final
    ordered take only sees about ``n`` rows; if the threshold ever keeps too
    few rows, the plan falls back to ordering every row, so the result is the
    same either way.
    """
    cols = geo.columns
    keyed = geo.withColumn("_u", _uniform(seed, cols))
    total = geo.count()
    want = min(n, total)
    if total > 0 and want < total:
        margin = 10 * (want ** 0.5) + 100
        p = min(1.0, (want + margin) / total)
        cand = keyed.where(F.col("_u") < p)
        if p < 1.0 and cand.count() >= want:
            keyed = cand
    order = [F.col("_u")] + [F.col(c).asc_nulls_first() for c in cols]
    return keyed.orderBy(*order).limit(want).select(*out_cols)


def density_grid(geo: DataFrame, cell: float = 0.01) -> DataFrame:
    """Counts of valid points per square grid cell, computed in exact decimals."""
    size = F.lit(Decimal(str(cell)))
    lat = F.col("latitude").cast("decimal(20,8)")
    lon = F.col("longitude").cast("decimal(20,8)")
    g = geo.groupBy(F.floor(lat / size).cast("bigint").alias("lat_index"), F.floor(lon / size).cast("bigint").alias("lon_index")).agg(_count())
    return g.select(
        "lat_index", "lon_index", (F.col("lat_index") * size).cast("double").alias("cell_lat"),
        (F.col("lon_index") * size).cast("double").alias("cell_lon"), "n",
    )


def correlation_matrix(clean: DataFrame, variables: list[str] = CORRELATION_VARIABLES) -> DataFrame:
    """Pairwise-complete Pearson correlations of whole-number or boolean variables as a long matrix; NULL for a constant variable.

    Rows are first counted by their combination of values. There are few of
    these, so each task sends a short table, and every pair's sums are exact
    whole numbers weighted by the counts.
    """
    counted = clean.groupBy(*[F.col(v).cast("int").alias(v) for v in variables]).agg(_count())
    # A combination without rows keeps all pairs in the matrix if the input is empty.
    none = clean.sparkSession.range(1).select(*[F.lit(None).cast("int").alias(v) for v in variables], F.lit(0).cast("long").alias("n"))
    values = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(v).alias("name"), F.col(v).alias("x")) for i, v in enumerate(variables)])
    pairs = counted.unionByName(none).select("n", values.alias("values")).select("n", "values", F.explode("values").alias("a")).select("n", "a", F.explode("values").alias("b"))
    x, y = F.col("a.x").cast("long"), F.col("b.x").cast("long")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(x.isNotNull() & y.isNotNull(), (F.col("n") * value).cast("decimal(20,0)"))), F.lit(0)).cast("decimal(19,0)")

    sums = pairs.groupBy(F.col("a.i").alias("_i"), F.col("b.i").alias("_j"), F.col("a.name").alias("var1"), F.col("b.name").alias("var2")).agg(
        total(F.lit(1)).alias("_n"), total(x).alias("_x"), total(y).alias("_y"), total(x * y).alias("_xy"), total(x * x).alias("_xx"), total(y * y).alias("_yy"))

    def spread(product: str, a: str, b: str) -> Column:
        return (F.col("_n") * F.col(product) - F.col(a) * F.col(b)).cast("double")

    sxx, syy = spread("_xx", "_x", "_x"), spread("_yy", "_y", "_y")
    bounded = F.least(F.greatest(spread("_xy", "_x", "_y") / (F.sqrt(sxx) * F.sqrt(syy)), F.lit(-1.0)), F.lit(1.0))
    r = F.when((sxx > 0) & (syy > 0), F.when(F.col("_i") == F.col("_j"), 1.0).otherwise(bounded))
    return sums.select("_i", "_j", "var1", "var2", r.alias("r")).orderBy("_i", "_j").drop("_i", "_j")


def top_correlations(clean: DataFrame, k: int = 10, variables: list[str] = CORRELATION_VARIABLES) -> DataFrame:
    m = correlation_matrix(clean, variables)
    order = {v: i for i, v in enumerate(variables)}
    idx = F.create_map(*[x for v, i in order.items() for x in (F.lit(v), F.lit(i))])
    m = m.withColumns({"_i": idx[F.col("var1")], "_j": idx[F.col("var2")]}).where(F.col("_i") < F.col("_j"))
    return m.orderBy(F.abs("r").desc_nulls_last(), "_i", "_j").limit(k).select("var1", "var2", "r")


def eda_summary(clean: DataFrame) -> DataFrame:
    """Ten metric/value text rows summarising the clean data."""
    fields = rules.CRITICAL_FIELDS
    g = clean.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("date").alias("lo"), F.max("date").alias("hi"),
        F.count_if("arrest").alias("arr"), F.count_if("domestic").alias("dom"),
        F.count_if(F.col("is_high_severity") == 1).alias("high"),
        F.mode("primary_type", True).alias("top_type"), F.mode("hour", True).alias("top_hour"),
        F.mode("day_name", True).alias("top_day"), F.count_distinct("district").alias("districts"),
        *[F.count(F.col(c)).alias(f"_nn_{c}") for c in fields],
    )
    nn_total = None
    for c in fields:
        nn_total = F.col(f"_nn_{c}") if nn_total is None else nn_total + F.col(f"_nn_{c}")

    def pct1(c: str) -> Column:
        return F.concat(C.half_up_ratio(F.col(c), F.col("n"), scale=1).cast("string"), F.lit("%"))

    rows = [
        ("Total Incidents", F.col("n").cast("string")),
        ("Date Range", F.concat(F.date_format("lo", "yyyy-MM-dd"), F.lit(" to "), F.date_format("hi", "yyyy-MM-dd"))),
        ("Arrest Rate", pct1("arr")),
        ("Domestic Violence Rate", pct1("dom")),
        ("High Severity Rate", pct1("high")),
        ("Most Common Crime", F.col("top_type")),
        ("Peak Hour", F.col("top_hour").cast("string")),
        ("Peak Day", F.col("top_day")),
        ("Districts Covered", F.col("districts").cast("string")),
        ("Data Quality Score", F.concat(C.half_up_ratio(nn_total, F.col("n") * len(fields), scale=1).cast("string"), F.lit("/100"))),
    ]
    arr = F.array(*[F.struct(F.lit(i).alias("_o"), F.lit(m).alias("metric"), v.alias("value")) for i, (m, v) in enumerate(rows)])
    return g.select(F.inline(arr)).orderBy("_o").drop("_o")
