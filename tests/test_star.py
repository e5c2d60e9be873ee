from pyspark.sql import functions as F

from blotter.operators import clean as co
from blotter.operators import reports as rep
from blotter.operators import star as so
from blotter.sources import tables


def build(spark, small_dir):
    rows = so.load_window(co.dedupe_incident_versions(co.clean_incidents(tables.read_incidents(spark, small_dir))))
    return rows, so.build_star(rows)


def test_star_invariants(spark, small_dir):
    rows, star = build(spark, small_dir)
    n_rows = rows.count()
    n_fact = star.fact_incident.count()
    n_rej = star.rejected.count()
    assert n_fact + n_rej == n_rows
    checks = {r["rule"]: r["violations"] for r in so.star_constraint_check(star).collect()}
    assert len(checks) == 11 and all(v == 0 for v in checks.values())
    d = star.dim_date.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    assert (d["hi"] - d["lo"]).days + 1 == d["n"]
    counts = {r["table_name"]: r["row_count"] for r in so.load_counts(star).collect()}
    assert counts["dim_time"] == 24 and counts["fact_incident"] == n_fact


def test_report_view_matches_joined_warehouse(spark, small_dir):
    _, star = build(spark, small_dir)
    joined = so.star_view(star)
    cols = ["incident_id", "district", "beat", "location_category", "primary_type", "severity_level", "hour", "day_name"]
    a = star.view.select(*cols).exceptAll(joined.select(*cols)).count()
    b = joined.select(*cols).exceptAll(star.view.select(*cols)).count()
    assert a == 0 and b == 0


def test_shares_sum_to_hundred(spark, small_dir):
    _, star = build(spark, small_dir)
    tot = rep.location_category_summary(star).agg(F.sum("percent_of_total")).first()[0]
    assert abs(float(tot) - 100) <= 0.05
    ds = rep.daily_district_series(star).agg(F.sum("daily_incidents")).first()[0]
    assert ds == star.view.where("district > 0").count()


def test_patrol_and_reallocation_rules(spark):
    from blotter.operators.star import Star

    rows = [(1, h, n, s) for h, n, s in [(0, 51, 7), (1, 50, 7), (2, 31, 6), (3, 30, 6)]]
    view = spark.createDataFrame(
        [(d, h, s, False) for d, h, n, s in rows for _ in range(n)], "district int, hour int, severity_level int, is_arrested boolean"
    ).withColumns({"time_of_day": F.lit("x"), "shift_period": F.lit("y")})
    star = Star(None, None, None, None, None, None, view)
    sizes = {r["hour"]: r["recommended_patrol_size"] for r in rep.patrol_schedule(star).collect()}
    assert sizes == {0: "4-5 officers", 1: "2-3 officers", 2: "2-3 officers", 3: "1-2 officers"}
    v2 = spark.createDataFrame([(1, 3)] * 100 + [(2, 1)] * 100, "district int, severity_level int")
    out = {r["district"]: r for r in rep.resource_reallocation(Star(None, None, None, None, None, None, v2)).collect()}
    assert float(out[1]["recommended_allocation_percent"]) == 75.0 and float(out[2]["allocation_change"]) == -25.0
    assert out[1]["action"] == "Increase resources" and out[2]["action"] == "Reduce resources"
