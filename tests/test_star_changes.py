"""Changes carried into a stored warehouse against a full rebuild. All rows are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from blotter import rules
from blotter.plans import incident_store, star_changes
from blotter.sources.releases import Release, Store
from tests.rows import raw_frame, raw_row
from tests.test_releases import NIGHTS
from tests.test_revisions import ch, changes

SHARED = ["fact_incident", "dim_crime_type", "agg_crime_statistics", "agg_hotspots", "rejected_facts", "latest_incidents", "type_counts", "crime_type_counts"]


def town(spark):
    """The last type has just enough incidents to keep its name, "Arson" one too few."""
    rng = random.Random(1)
    least = rules.RARE_TYPE_MIN_COUNT
    kinds = ["THEFT"] * (least + 50) + ["ARSON"] * (least - 1) + ["STALKING"] * least
    rows = [raw_row(i, date=NIGHTS[i % 3], ptype=t, desc=rng.choice(["B", "D", "x" * 300]), lat=41.7 + rng.randrange(9) / 100, arrest=i % 5 == 0) for i, t in enumerate(kinds)]
    return raw_frame(spark, [*rows, raw_row(9001, date="no date"), raw_row(9002, date="01/05/1999 10:00:00 AM")]), least


@pytest.mark.parametrize("case", ["fold", "name", "same types"])
def test_changes_give_the_warehouse_of_a_full_rebuild(spark, tmp_path, monkeypatch, case):
    root = str(tmp_path / "store")
    raw, least = town(spark)
    late = "2025-02-02T00:00:00"
    feed = {
        "fold": [ch(1, 2 * least + 60, "delete", late), ch(2, 9001, "delete", late), ch(3, 0, "delete", late)],
        "name": [ch(1, 9002, "update", late), ch(2, 1, "update", late, ptype="arson"), ch(3, 2 * least + 70, "update", late)],
        "same types": [ch(1, 3, "delete", late)],
    }[case]
    incident_store.create(raw, root)
    before = Store(spark, root).tables["fact_incident"]["parts"]
    with monkeypatch.context() as partly:
        partly.setattr(incident_store, "_load_warehouse", lambda *_: 1 / 0)  # no full rebuild
        incident_store.update(spark, root, changes=changes(spark, feed))
    store = Store(spark, root)
    incident_store.create(store.read("incidents"), str(tmp_path / "rebuilt"))
    rebuilt = Store(spark, str(tmp_path / "rebuilt"))
    for name in SHARED:
        assert sorted(map(str, store.read(name).collect())) == sorted(map(str, rebuilt.read(name).collect())), name
    after = store.tables["fact_incident"]["parts"]
    if case == "same types":
        assert [y for y in before if before[y] != after[y]] == ["2022"]
    else:
        types = {r["primary_type"] for r in store.read("dim_crime_type").collect()}
        assert "Stalking" not in types and ("Arson" in types) == (case == "name")


def test_another_load_day_needs_a_full_rebuild(spark, tmp_path):
    root = str(tmp_path / "store")
    raw = raw_frame(spark, [raw_row(i, date=NIGHTS[i % 3]) for i in range(9)])
    store = incident_store.create(raw, root, "2023-12-31 00:00:00")
    assert star_changes.can_follow(store, "2023-12-31 00:00:00") and not star_changes.can_follow(store, rules.DEFAULT_AS_OF)
    incident_store.update(spark, root, changes=changes(spark, [ch(1, 1, "delete", "2025-02-02T00:00:00")]))
    assert Store(spark, root).read("fact_incident").agg(F.count(F.lit(1))).first()[0] == 8


def test_unchanged_incidents_and_facts_are_not_shuffled(spark, tmp_path, monkeypatch):
    """Also where Spark itself takes the changed ids for too many to send to every executor."""
    root = str(tmp_path / "store")
    incident_store.create(raw_frame(spark, [raw_row(i, date=NIGHTS[i % 3]) for i in range(200)]), root)
    plans = {}
    write = Release.write
    monkeypatch.setattr(Release, "write", lambda self, name, rows, by=None: plans.update({name: rows._jdf.queryExecution().toString()}) or write(self, name, rows, by))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        incident_store.update(spark, root, changes=changes(spark, [ch(1, 1, "delete", "2025-02-02T00:00:00")]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for name in ("incidents", "fact_incident"):
        assert "BroadcastHashJoin" in plans[name] and "SortMergeJoin" not in plans[name], name
