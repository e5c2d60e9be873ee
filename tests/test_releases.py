"""Stored tables that change together: stops, reruns, broken rules and conflicts. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.operators import revisions as rev
from blotter.operators import star as so
from blotter.plans import incident_store
from blotter.sources import export_lines, warehouse
from blotter.sources.releases import Release, ReleaseConflict, Store
from blotter.sources.tables import RAW_COLUMNS
from blotter.streaming import board
from tests.rows import raw_frame, raw_row
from tests.test_revisions import ch, changes

NIGHTS = ["01/05/2022 10:00:00 AM", "03/07/2023 11:00:00 PM", "07/08/2024 01:00:00 AM"]


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def incidents(spark, ids=range(1, 31)):
    rows = [raw_row(i, date=NIGHTS[i % 3], ptype=("THEFT", "ROBBERY")[i % 2], lat=41.7 + i % 4 / 100, district=str(i % 3), arrest=i % 5 == 0) for i in ids]
    return raw_frame(spark, [*rows, *rows[:3]])


def export(spark, rows):
    """Export lines for (file, line, id, date, updated, district, arrest)."""
    text = '{2},HA1,{3},001XX N TEST ST,0820,THEFT,RETAIL,STREET,{6},false,0832,{5},1,2,06,1.0,2.0,2022,{4},41.8,-87.7,"(41.8, -87.7)"'
    return spark.createDataFrame([(r[0], r[1], text.format(*r) if len(r) > 2 else "broken") for r in rows], board.LINES)


@pytest.fixture
def lines(spark):
    return export(spark, [
        ("a.csv", 2, 3, NIGHTS[1], "02/01/2025 10:00:00 AM", 2, "true"), ("a.csv", 3, 77, NIGHTS[2], "02/01/2025 10:00:00 AM", 1, "false"),
        ("b.csv", 2, 3, NIGHTS[0], "02/01/2025 10:00:00 AM", 1, "false"), ("b.csv", 3, 4, NIGHTS[0], "01/01/2020 10:00:00 AM", 9, "true"), ("b.csv", 4),
        ("b.csv", 5, 78, "no date", "02/01/2025 10:00:00 AM", 1, "false"),
    ])


def test_a_stopped_load_leaves_the_tables_of_the_one_before(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "warehouse")
    first, second = incident_store.star_of(incidents(spark)), incident_store.star_of(incidents(spark, range(10, 60)))
    counts = {r["table_name"]: r["row_count"] for r in warehouse.write_star(first, root).collect()}
    assert counts["fact_incident"] == 30 and counts["dim_time"] == 24 and list(counts) == warehouse.TABLES
    for name in ("agg_crime_statistics", "agg_hotspots", "latest_incidents"):
        with monkeypatch.context() as stopped:
            stopped.setattr(so, name, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                warehouse.write_star(second, root)
        assert {r["table_name"]: r["row_count"] for r in warehouse.table_counts(Store(spark, root)).collect()} == counts
    for _ in range(2):
        warehouse.write_star(second, root)
        store = Store(spark, root)
        assert same(store.read("fact_incident"), second.fact_incident) and same(store.read("dim_location"), second.dim_location)
        assert store.read("latest_incidents").count() == 5


def test_a_broken_rule_leaves_the_tables_as_they_were(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    good = incident_store.star_of(incidents(spark))
    warehouse.write_star(good, root)
    bad = incident_store.star_of(incidents(spark))
    bad.fact_incident = bad.fact_incident.unionByName(bad.fact_incident.limit(1))
    with pytest.raises(warehouse.ConstraintViolation):
        warehouse.write_star(bad, root)
    assert Store(spark, root).number == 1 and same(Store(spark, root).read("fact_incident"), good.fact_incident)


def test_unchanged_years_are_taken_over(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    warehouse.write_star(incident_store.star_of(incidents(spark)), root)
    before = Store(spark, root).tables["fact_incident"]["parts"]
    raw = incidents(spark).withColumn("arrest", F.when(F.col("id") == 3, True).otherwise(F.col("arrest")))
    star = incident_store.star_of(raw)
    facts = warehouse.refresh_star(star, root)
    after = Store(spark, root).tables["fact_incident"]["parts"]
    assert same(facts, star.fact_incident) and [y for y in before if before[y] != after[y]] == ["2022"]
    # A year without facts goes.
    gone = incident_store.star_of(raw.where("date NOT LIKE '%2023%'"))
    assert same(warehouse.refresh_star(gone, root), gone.fact_incident) and "2023" not in Store(spark, root).tables["fact_incident"]["parts"]


def test_update_merges_in_place_and_a_rerun_changes_nothing(spark, tmp_path, lines, monkeypatch):
    root, raw = str(tmp_path / "store"), incidents(spark)
    feed = changes(spark, [
        ch(1, 5, "delete", "2025-02-02T00:00:00"), ch(2, 6, "update", "2025-02-02T00:00:00"), ch(3, 77, "delete", "2025-02-02T00:00:00"),
        ch(3, 77, "delete", "2025-02-02T00:00:00"), ch(4, 900, "update", "2025-02-02T00:00:00"), ch(5, 8, "update", "2025-02-02T00:00:00.500000"),
    ])
    incident_store.create(raw, root)
    with monkeypatch.context() as stopped:
        stopped.setattr(warehouse, "add_star", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incident_store.update(spark, root, lines, feed)
    assert same(Store(spark, root).read("incidents"), rev.merge_current(raw))
    found = {r["id"]: r for r in incident_store.update(spark, root, lines, feed).collect()}
    assert {i: r["action"] for i, r in found.items()} == {3: "changed", 5: "deleted", 6: "changed", 8: "changed", 78: "inserted"}
    assert found[5]["changed_columns"] is None and found[3]["changed_columns"] == ["case_number", "primary_type", "district", "updated_on", "latitude", "location"]
    store = Store(spark, root)
    want = rev.apply_incident_revisions(rev.merge_current(raw, export_lines.ingest_export_files(lines)), feed)
    assert same(store.read("incidents").select(*RAW_COLUMNS), want.select(*RAW_COLUMNS))
    assert same(store.read("fact_incident"), incident_store.star_of(want).fact_incident)
    assert [(r["line_no"], r["reason"]) for r in store.read("export_rejects").collect()] == [(4, "field_count")]
    assert incident_store.update(spark, root, lines, feed).count() == 0 and Store(spark, root).number == store.number
    # Either input can come alone.
    assert incident_store.update(spark, root, changes=changes(spark, [ch(9, 7, "delete", "2025-03-01T00:00:00")])).count() == 1
    assert incident_store.update(spark, root).count() == 0


def test_of_two_jobs_on_one_release_the_second_fails(spark, tmp_path):
    root = str(tmp_path / "store")
    one, two = Release(spark, root), Release(spark, root)
    one.write("t", spark.range(3))
    two.write("t", spark.range(5))
    one.publish()
    with pytest.raises(ReleaseConflict):
        two.publish()
    assert Store(spark, root).read("t").count() == 3


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4, 5], [5, 4, 3, 2, 1, 0, 2, 5]])
def test_the_board_counts_each_incident_once_in_any_order(spark, tmp_path, lines, order):
    raw, rows = incidents(spark), sorted(lines.collect())
    root, landing = str(tmp_path / "store"), tmp_path / "in"
    board.initialize_board(raw, root, buckets=3)
    for k, row in enumerate(order):
        spark.createDataFrame([rows[row]], board.LINES).coalesce(1).write.parquet(str(landing / str(k)))
        if k % 3 == 2 or k == len(order) - 1:  # the stream stops and starts again
            board.start_board(spark, str(landing / "*"), root, str(tmp_path / "progress"), max_files_per_trigger=2, buckets=3).awaitTermination()
    merged = rev.merge_current(raw, export_lines.ingest_export_files(lines)).collect()
    want = {}
    for r in merged:
        if r["date"] != "no date":
            cell = want.setdefault((int(r["district"]), dt.datetime.strptime(r["date"], "%m/%d/%Y %I:%M:%S %p").date()), [0, 0, 0])
            for k, one in enumerate((True, r["arrest"], r["domestic"])):
                cell[k] += bool(one)
    assert {(r["district"], r["date"]): list(r)[2:] for r in board.board_table(spark, root).collect()} == want
