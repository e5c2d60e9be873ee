"""Planning reports and forecasts on small inputs made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.models.forecast import forecast_coming_weeks
from blotter.operators import planning
from blotter.operators import revisions as rev
from tests.rows import raw_frame, raw_row
from tests.test_revisions import ch, changes


def at_places(spark, counts, year=2022):
    rows = [(dt.datetime(year, 5, 1), 41.0 + k, -87.0, True) for k, n in enumerate(counts) for _ in range(n)]
    return spark.createDataFrame(rows + [(dt.datetime(year, 5, 2), None, None, False)], "date timestamp_ntz, latitude double, longitude double, has_valid_coords boolean")


def test_fewest_places_that_hold_a_share(spark):
    rows = at_places(spark, [5, 3, 1, 1]).unionByName(at_places(spark, [2] * 5, 2023))
    found = {(r["year"], r["share_pct"]): tuple(r)[2:] for r in planning.incident_concentration(rows).collect()}
    assert found == {(2022, 25): (10, 4, 1, 25.0), (2022, 50): (10, 4, 1, 25.0), (2022, 80): (10, 4, 2, 50.0),
                     (2023, 25): (10, 5, 2, 40.0), (2023, 50): (10, 5, 3, 60.0), (2023, 80): (10, 5, 4, 80.0)}


def test_beats_are_ranked_by_recent_density(spark):
    beats = spark.createDataFrame([(111, 1, 2.0), (112, 1, 1.0), (113, 1, 4.0), (114, 1, 0.0)], "beat int, district int, area_km2 double")
    last = dt.datetime(2022, 6, 30, 23)
    seen = [(111, 1, 0)] * 4 + [(112, 1, 89)] * 2 + [(113, 1, 90)] * 50 + [(113, 0, 0)] * 50 + [(999, 1, 0)]
    rows = spark.createDataFrame([(b, h, last - dt.timedelta(days=d)) for b, h, d in seen], "beat int, is_high_severity int, date timestamp_ntz")
    found = [tuple(r) for r in planning.beat_response_priority(rows, beats).collect()]
    assert found == [(111, 1, 2.0, 4, 2.0, 1), (112, 1, 1.0, 2, 2.0, 1), (113, 1, 4.0, 0, 0.0, 3), (114, 1, 0.0, 0, None, 4)]


def test_time_to_clearance_counts_the_first_arrest(spark):
    day = "01/05/2022 12:00:00 PM"
    raw = raw_frame(spark, [
        raw_row(1, date=day), raw_row(2, date=day, ptype=" theft "), raw_row(3, date=day, arrest=None), raw_row(4, date=day),
        raw_row(5, date=day, arrest=True), raw_row(6, date=day), raw_row(7, date="none"), raw_row(8, date=day, ptype="ARSON"), raw_row(9, date="01/05/2019 12:00:00 PM"),
    ])
    feed = changes(spark, [
        ch(1, 1, "update", "2022-01-08T12:00:00", arrest=False), ch(2, 1, "update", "2022-01-09T12:00:00"), ch(3, 1, "update", "2022-01-10T12:00:00", arrest=False),
        ch(4, 2, "update", "2022-01-07T00:00:00", ptype="ARSON"), ch(5, 3, "delete", "2022-01-08T00:00:00"), ch(6, 3, "update", "2022-01-25T12:00:00"),
        ch(7, 4, "update", "2022-01-07T12:00:00"), ch(8, 4, "delete", "2022-01-08T12:00:00"), ch(9, 5, "update", "2022-01-08T12:00:00"), ch(10, 6, "purge", "2022-01-08T12:00:00"),
    ])
    found = {r["primary_type"]: tuple(r)[1:] for r in planning.time_to_clearance(raw, feed).collect()}
    assert found == {"THEFT": (4, 3, 4.0), "ARSON": (1, 0, None)}
    more = changes(spark, [ch(11, 6, "update", "2022-01-09T00:00:00")]).unionByName(feed)
    assert {r["primary_type"]: r["median_days"] for r in planning.time_to_clearance(raw, more).collect()}["THEFT"] == pytest.approx((3.5 + 4) / 2)


def test_versions_of_a_busy_incident_are_numbered_across_days(spark):
    start = dt.datetime(2022, 2, 1)
    feed = [ch(k, 1, "delete" if k % 5 == 4 else "update", (start + dt.timedelta(hours=7 * (k // 2))).isoformat(), ptype=f"T{k}") for k in range(120)]
    found = sorted(rev.incident_version_history(raw_frame(spark, [raw_row(1), raw_row(2)]), changes(spark, feed)).where("id = 1").collect())
    value, begins = "THEFT", [dt.datetime(2022, 1, 6, 10), *[r[3] for r in feed]]
    assert [r["version"] for r in found] == list(range(121)) and [r["valid_from"] for r in found] == begins
    assert [r["valid_to"] for r in found] == [*begins[1:], None]
    for r, change in zip(found[1:], feed):
        value = change[5] if change[2] == "update" else value
        assert r["primary_type"] == value and r["is_deleted"] == (change[2] == "delete")


def test_coming_weeks_follow_weekday_and_level(spark, tmp_path):
    """Two districts with fixed weekday counts: the forecast must find them again, and its range must hold them."""
    days = spark.range(400).select((F.lit("2022-01-01").cast("date") + F.col("id").cast("int")).alias("day"))
    daily = days.select("day", F.explode(F.array(F.lit(1), F.lit(2))).alias("district")).withColumn("n", F.col("district") * 3 + F.when(F.weekday("day") >= 5, 6).otherwise(0))
    rows = daily.select("district", F.col("day").cast("timestamp_ntz").alias("date"), F.explode(F.sequence(F.lit(1), "n")))
    known = "2022-12-31"
    found = forecast_coming_weeks(rows.unionByName(rows.limit(5).withColumn("district", F.lit(0))), str(tmp_path / "model"), last_day=known).collect()
    assert len(found) == 2 * 28 and (tmp_path / "model").exists()
    assert {r["date"] for r in found} == {dt.date(2022, 12, 31) + dt.timedelta(days=k) for k in range(1, 29)}
    for r in found:
        true = r["district"] * 3 + (6 if r["date"].weekday() >= 5 else 0)
        assert 0 <= r["low"] <= r["predicted"] <= r["high"] and r["predicted"] == pytest.approx(true, abs=0.6)
