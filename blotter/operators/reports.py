"""Descriptive, diagnostic and resource-planning reports over the star schema.

Every report reads the star's report view (facts joined to their dimensions)
and is a grouped aggregate: Spark computes partial aggregates per task before
the shuffle, so a hot district, beat or type never lands whole on one task.
Shares of a total take the total from a one-row aggregate that is broadcast.
Windows without a partition key run only over small grouped results
(districts, types, hours), never over facts.

Shorthand used below: ``n`` counts facts, ``rate`` is ``100 * arrests / n``
half-up to 2 decimals and ``sev`` the truncated integer mean of severity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter import rules
from blotter.functions import columns as C
from blotter.operators.star import Star



def _n() -> Column:
    return F.count(F.lit(1)).alias("n")


def _arrests() -> Column:
    return F.count_if("is_arrested").alias("arrests")


def _sev_sum() -> Column:
    return F.sum("severity_level").alias("_sev")


def _sev() -> Column:
    return C.int_mean(F.col("_sev"), F.col("n"))


def _rate() -> Column:
    return C.rate_pct(F.col("arrests"), F.col("n"))


def _total(view: DataFrame) -> DataFrame:
    return F.broadcast(view.agg(F.count(F.lit(1)).alias("_total")))


def overall_kpis(star: Star) -> DataFrame:
    v = star.view
    g = v.agg(
        _n(), _arrests(), F.count_if("is_domestic").alias("domestic"),
        F.count_if("is_high_severity").alias("high"), F.count_distinct("date_key").alias("days"),
    )
    return g.select(
        F.col("n").alias("total_incidents"), F.col("arrests").alias("total_arrests"), _rate().alias("arrest_rate"),
        F.col("domestic").alias("domestic_incidents"), F.col("high").alias("high_severity_crimes"),
        F.col("days").cast("bigint").alias("days_covered"),
    )


def monthly_volume(star: Star) -> DataFrame:
    g = star.view.groupBy(F.year("full_date").alias("year"), "month", "month_name").agg(_n(), _arrests())
    return g.select(
        "year", "month_name", "month", F.col("n").alias("incident_count"), "arrests", _rate().alias("arrest_rate")
    ).orderBy("year", "month")


def top_crime_types(star: Star, k: int = 10) -> DataFrame:
    v = star.view
    g = v.groupBy("primary_type", "category").agg(_n(), _arrests(), _sev_sum()).crossJoin(_total(v))
    out = g.select(
        "primary_type", "category", F.col("n").alias("incident_count"),
        C.rate_pct(F.col("n"), F.col("_total")).alias("percent_of_total"),
        _sev().alias("avg_severity"), F.col("arrests").alias("arrests_count"), _rate().alias("arrest_rate"),
    )
    return out.orderBy(F.col("incident_count").desc(), "primary_type").limit(k)


def district_summary(star: Star) -> DataFrame:
    g = star.view.where(F.col("district") > 0).groupBy("district").agg(
        _n(), _arrests(), _sev_sum(), F.count_if("is_domestic").alias("domestic")
    )
    return g.select(
        "district", F.col("n").alias("total_incidents"), "arrests", _rate().alias("arrest_rate"),
        _sev().alias("avg_severity"), F.col("domestic").alias("domestic_cases"),
    ).orderBy(F.col("total_incidents").desc(), "district")


def hourly_pattern(star: Star) -> DataFrame:
    g = star.view.groupBy("hour", "time_of_day", "shift_period").agg(_n(), _sev_sum(), _arrests())
    return g.select(
        F.col("hour").cast("int"), "time_of_day", "shift_period", F.col("n").alias("incident_count"),
        _sev().alias("avg_severity"), "arrests",
    ).orderBy("hour")


def weekday_pattern(star: Star) -> DataFrame:
    g = star.view.groupBy("day_of_week", "day_name", "is_weekend").agg(_n(), _sev_sum(), _arrests())
    return g.orderBy("day_of_week").select(
        "day_name", "is_weekend", F.col("n").alias("incident_count"), _sev().alias("avg_severity"),
        "arrests", _rate().alias("arrest_rate"),
    )


def location_category_summary(star: Star) -> DataFrame:
    v = star.view
    g = v.groupBy("location_category").agg(_n(), _sev_sum(), _arrests()).crossJoin(_total(v))
    return g.select(
        "location_category", F.col("n").alias("incident_count"),
        C.rate_pct(F.col("n"), F.col("_total")).alias("percent_of_total"),
        _sev().alias("avg_severity"), "arrests",
    ).orderBy(F.col("incident_count").desc(), "location_category")


def yoy_change(star: Star) -> DataFrame:
    """Latest year's count per type against the type's previous year with facts, largest percent change first."""
    v = star.view
    per = v.groupBy("primary_type", F.year("full_date").alias("year")).agg(_n())
    w = Window.partitionBy("primary_type").orderBy("year")
    per = per.withColumn("prev", F.lag("n").over(w))
    latest = F.broadcast(per.agg(F.max("year").alias("_latest")))
    out = per.crossJoin(latest).where((F.col("year") == F.col("_latest")) & F.col("prev").isNotNull())
    change = C.half_up_ratio(F.col("n") - F.col("prev"), F.col("prev")).cast("decimal(10,2)")
    return out.select(
        "primary_type", F.col("year").cast("int"), F.col("n").alias("incident_count"),
        F.col("prev").alias("prev_year_count"), change.alias("yoy_change_percent"),
    ).orderBy(F.abs("yoy_change_percent").desc(), "primary_type")


def _top_types(v: DataFrame, k: int) -> DataFrame:
    t = v.groupBy("primary_type").agg(_n())
    return t.orderBy(F.col("n").desc(), "primary_type").limit(k).select("primary_type")


def seasonal_pattern(star: Star, k: int = 5) -> DataFrame:
    """Mean count per (crime-type key, day) cell, for the top types by quarter."""
    v = star.view
    top = _top_types(v, k)
    cells = v.join(F.broadcast(top), "primary_type", "left_semi").groupBy(
        "primary_type", "crime_type_key", "date_key", "quarter"
    ).agg(_n())
    g = cells.groupBy("primary_type", "quarter").agg(F.avg("n").alias("avg_incidents_per_cell"))
    return g.select("primary_type", F.col("quarter").cast("int"), "avg_incidents_per_cell").orderBy("primary_type", "quarter")


def arrest_rate_by_time(star: Star, k: int = 10, min_n: int = 100) -> DataFrame:
    v = star.view
    top = _top_types(v, k)
    g = v.join(F.broadcast(top), "primary_type", "left_semi").groupBy("primary_type", "time_of_day").agg(_n(), _arrests())
    return g.where(F.col("n") >= min_n).select(
        "primary_type", "time_of_day", F.col("n").alias("total_incidents"), "arrests", _rate().alias("arrest_rate")
    ).orderBy("primary_type", "time_of_day")


def type_cooccurrence(star: Star, min_n: int = 10, min_districts: int = 15) -> DataFrame:
    """Pairs of types common together in many districts.

    The self-join runs over (district, type) cells, a table bounded by
    districts x offense labels, never over facts.
    """
    v = star.view
    cells = v.where(F.col("district") > 0).groupBy("district", "primary_type").agg(_n()).where(F.col("n") >= min_n)
    a = cells.select("district", F.col("primary_type").alias("crime1"), F.col("n").alias("n1"))
    b = cells.select("district", F.col("primary_type").alias("crime2"), F.col("n").alias("n2"))
    pairs = a.join(b, "district").where(F.col("crime1") < F.col("crime2"))
    g = pairs.groupBy("crime1", "crime2").agg(
        F.count(F.lit(1)).alias("districts_with_both"), F.sum("n1").alias("_s1"), F.sum("n2").alias("_s2")
    ).where(F.col("districts_with_both") >= min_districts)
    return g.select(
        "crime1", "crime2", "districts_with_both",
        (F.col("_s1") / F.col("districts_with_both")).cast("bigint").alias("avg_count_crime1"),
        (F.col("_s2") / F.col("districts_with_both")).cast("bigint").alias("avg_count_crime2"),
    ).orderBy(F.col("districts_with_both").desc(), "crime1", "crime2")


def domestic_pattern(star: Star, types: tuple[str, ...] = ("Battery", "Assault", "Criminal Damage")) -> DataFrame:
    v = star.view.where(F.col("is_domestic") & F.col("primary_type").isin(*types))
    g = v.groupBy("primary_type", "day_of_week", "day_name", "time_of_day").agg(_n(), _arrests())
    g = g.withColumn("_type_total", F.sum("n").over(Window.partitionBy("primary_type")))
    return g.orderBy("primary_type", "day_of_week", "time_of_day").select(
        "primary_type", "day_name", "time_of_day", F.col("n").alias("domestic_incidents"),
        C.rate_pct(F.col("n"), F.col("_type_total")).alias("percent_of_crime_type"), "arrests",
    )


def high_risk_beats(star: Star, k: int = 20) -> DataFrame:
    v = star.view.where((F.col("district") > 0) & (F.col("beat") > 0))
    g = v.groupBy("district", "beat").agg(_n(), _sev_sum(), F.count_if("is_high_severity").alias("high"), _arrests())
    return g.select(
        "district", "beat", F.col("n").alias("incident_count"), _sev().alias("avg_severity"),
        F.col("high").alias("high_severity_crimes"), "arrests", _rate().alias("arrest_rate"),
    ).orderBy(F.col("incident_count").desc(), "district", "beat").limit(k)


def daily_district_series(star: Star) -> DataFrame:
    v = star.view.where(F.col("district") > 0)
    g = v.groupBy("full_date", "month", "day_of_week", "is_weekend", "district").agg(
        _n(), _sev_sum(), _arrests(), F.count_if("is_domestic").alias("domestic")
    )
    return g.select(
        "full_date", F.year("full_date").alias("year"), "month", "day_of_week", "is_weekend", "district",
        F.col("n").alias("daily_incidents"), _sev().alias("avg_severity"), F.col("arrests").alias("daily_arrests"),
        F.col("domestic").alias("domestic_incidents"),
    ).orderBy("full_date", "district")


def hourly_location_features(star: Star, min_n: int = 10) -> DataFrame:
    g = star.view.groupBy("hour", "time_of_day", "location_category", "category").agg(_n(), _sev_sum())
    return g.where(F.col("n") >= min_n).select(
        F.col("hour").cast("int"), "time_of_day", "location_category", F.col("category").alias("crime_category"),
        F.col("n").alias("incident_count"), _sev().alias("avg_severity"),
    ).orderBy("hour", "location_category", "crime_category")


def district_priority(star: Star) -> DataFrame:
    """Districts ranked into tiers from cross-district quartiles, each with an action."""
    g = star.view.where(F.col("district") > 0).groupBy("district").agg(
        _n(), _arrests(), _sev_sum(), F.count_if("is_high_severity").alias("high")
    )
    g = g.select("district", "n", _sev().alias("sev"), _rate().alias("rate"), "high")
    q = F.broadcast(g.agg(
        F.percentile("n", 0.75).alias("_pn"), F.percentile("sev", 0.75).alias("_ps"), F.percentile("rate", 0.25).alias("_pr"),
    ))
    x = g.crossJoin(q)
    busy, severe, weak = F.col("n") > F.col("_pn"), F.col("sev") > F.col("_ps"), F.col("rate") < F.col("_pr")
    tier = F.when(busy & severe & weak, rules.TIER_CRITICAL).when(busy | severe, rules.TIER_HIGH).otherwise(rules.TIER_STANDARD)
    action = (
        F.when(weak, rules.ACTION_WEAK).when(busy, rules.ACTION_BUSY).when(severe, rules.ACTION_SEVERE).otherwise(rules.ACTION_DEFAULT)
    )
    tier_rank = F.when(tier == rules.TIER_CRITICAL, 0).when(tier == rules.TIER_HIGH, 1).otherwise(2)
    return x.select(
        "district", F.col("n").alias("total_incidents"), F.col("sev").alias("avg_severity"),
        F.col("rate").alias("arrest_rate"), F.col("high").alias("high_severity_crimes"),
        tier.alias("priority_level"), action.alias("recommendation"), tier_rank.alias("_rank"),
    ).orderBy("_rank", F.col("total_incidents").desc(), "district").drop("_rank")


def patrol_schedule(star: Star, k: int = 30) -> DataFrame:
    v = star.view.where(F.col("district") > 0)
    g = v.groupBy("district", "hour", "time_of_day", "shift_period").agg(_n(), _sev_sum(), _arrests())
    g = g.withColumn("sev", _sev())
    n, sev = F.col("n"), F.col("sev")
    size = F.when((n > 50) & (sev > 6), rules.PATROL_LARGE).when((n > 30) | (sev > 6), rules.PATROL_MEDIUM).otherwise(rules.PATROL_SMALL)
    out = g.select(
        "district", F.col("hour").cast("int"), "time_of_day", "shift_period", F.col("n").alias("incident_count"),
        F.col("sev").alias("avg_severity"), "arrests", (n * sev).cast("decimal(10,2)").alias("risk_score"),
        size.alias("recommended_patrol_size"),
    )
    return out.orderBy(F.col("risk_score").desc(), "district", "hour").limit(k)


def _prevention_strategy() -> Column:
    expr = None
    t = F.lower(F.col("primary_type"))
    for word, loc, advice in rules.PREVENTION_RULES:
        cond = F.coalesce(t.contains(word), F.lit(False))
        if loc is not None:
            cond = cond & (F.col("location_category") == loc)
        expr = F.when(cond, advice) if expr is None else expr.when(cond, advice)
    return expr.otherwise(rules.PREVENTION_DEFAULT)


def prevention_strategies(star: Star, min_n: int = 100) -> DataFrame:
    g = star.view.groupBy("primary_type", "location_category").agg(_n(), _arrests()).where(F.col("n") >= min_n)
    low = F.col("arrests") * 100 < F.col("n") * rules.ENFORCEMENT_LOW_RATE
    return g.select(
        "primary_type", "location_category", F.col("n").alias("incident_count"), _rate().alias("current_arrest_rate"),
        _prevention_strategy().alias("prevention_strategy"),
        F.when(low, rules.ENFORCEMENT_LOW).otherwise(rules.ENFORCEMENT_OK).alias("enforcement_recommendation"),
    ).orderBy(F.col("incident_count").desc(), "primary_type", "location_category")


def resource_reallocation(star: Star, band: float = rules.REALLOCATION_BAND) -> DataFrame:
    """Share of resources each district needs (incidents x severity) against an equal split."""
    g = star.view.where(F.col("district") > 0).groupBy("district").agg(_n(), _sev_sum())
    g = g.withColumn("sev", _sev()).withColumn("load", (F.col("n") * F.col("sev")).cast("decimal(38,0)"))
    tot = F.broadcast(g.agg(F.sum("load").alias("_load_total"), F.count(F.lit(1)).alias("_districts")))
    x = g.crossJoin(tot)
    # Exact rationals: needed = 100 load / T, current = 100 / D, change = 100 (load D - T) / (T D).
    den = (F.col("_load_total") * F.col("_districts")).cast("decimal(38,0)")
    change_num = F.col("load") * F.col("_districts") - F.col("_load_total")
    action = (
        F.when(change_num * 100 > den * band, rules.REALLOCATE_UP)
        .when(change_num * 100 < -den * band, rules.REALLOCATE_DOWN)
        .otherwise(rules.REALLOCATE_KEEP)
    )
    return x.select(
        "district", F.col("n").alias("total_incidents"), F.col("sev").cast("decimal(5,2)").alias("avg_severity"),
        C.half_up_ratio(F.col("load"), F.col("_load_total")).cast("decimal(5,2)").alias("recommended_allocation_percent"),
        C.half_up_ratio(F.lit(1), F.col("_districts")).cast("decimal(5,2)").alias("current_allocation_percent"),
        C.half_up_ratio(change_num, den).cast("decimal(5,2)").alias("allocation_change"),
        action.alias("action"), change_num.alias("_c"), den.alias("_d"),
    ).orderBy((F.col("_c") / F.col("_d")).desc(), "district").drop("_c", "_d")


def export_daily(star: Star) -> DataFrame:
    v = star.view
    g = v.groupBy(
        "full_date", "month", "month_name", "day_of_week", "day_name", "is_weekend", "district", "primary_type", "category"
    ).agg(_n(), _arrests(), _sev_sum())
    return g.select(
        F.col("full_date").alias("date"), F.year("full_date").alias("year"), "month", "month_name", "day_of_week",
        "day_name", "is_weekend", "district", F.col("primary_type").alias("crime_type"),
        F.col("category").alias("crime_category"), F.col("n").alias("incident_count"), "arrests",
        _sev().alias("avg_severity"),
    ).orderBy("date", "district", "crime_type")


def export_geo(star: Star, min_n: int = 5) -> DataFrame:
    v = star.view.where(F.col("has_valid_coords"))
    keys = ["district", "beat", "location_category", "latitude", "longitude", "primary_type"]
    g = v.groupBy(*keys).agg(_n(), _sev_sum()).where(F.col("n") >= min_n)
    return g.select(*keys, F.col("n").alias("incident_count"), _sev().alias("avg_severity")).orderBy(
        F.col("incident_count").desc(), *keys
    )


def beat_workload_share(star: Star) -> DataFrame:
    """Each beat's severity-weighted workload and its share of its district's workload.

    Workload is incidents times the truncated mean severity, the same load
    measure the district reallocation uses, taken one level down so a
    district commander can split patrols between beats. The district total
    is a window over the grouped beats (a few dozen rows per district).
    """
    g = star.view.where((F.col("district") > 0) & (F.col("beat") > 0)).groupBy("district", "beat").agg(_n(), _sev_sum())
    g = g.withColumn("sev", _sev()).withColumn("workload", (F.col("n") * F.col("sev")).cast("bigint"))
    g = g.withColumn("district_workload", F.sum("workload").over(Window.partitionBy("district")).cast("bigint"))
    return g.select(
        "district", "beat", F.col("n").alias("incidents"), F.col("sev").alias("avg_severity"), "workload", "district_workload",
        C.rate_pct(F.col("workload"), F.col("district_workload")).alias("workload_share"),
    ).orderBy("district", F.col("workload").desc(), "beat")
