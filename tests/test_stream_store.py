"""The streams store what changed, not the whole table again. Incidents, changes and export lines are made up."""

from datetime import datetime

from blotter.sources.releases import Store
from blotter.sources.tables import REVISION_SCHEMA
from blotter.streaming import board
from blotter.streaming import revisions as live
from tests.rows import raw_frame, raw_row


def _change(cid, id, kind, day, ptype=None):
    at = datetime(2022, 2, day)
    given = {"change_id": cid, "id": id, "change_kind": kind, "changed_at": at, "received_at": at, "primary_type": ptype}
    return tuple(given.get(name) for name in _names())


def _names():
    return REVISION_SCHEMA.names if hasattr(REVISION_SCHEMA, "names") else [part.split()[0] for part in REVISION_SCHEMA.split(",")]


def test_a_batch_stores_only_changed_incidents(spark, tmp_path):
    root, landing, progress = (str(tmp_path / name) for name in ("store", "landing", "progress"))
    live.initialize_state(raw_frame(spark, [raw_row(i) for i in range(1, 41)]), root, buckets=4)
    first = dict(Store(spark, root).tables["incidents"]["parts"])
    batches = [[_change(1, 1, "update", 5, "ARSON"), _change(2, 2, "delete", 5)], [_change(3, 1, "update", 3, "THEFT"), _change(4, 3, "update", 6, "ROBBERY")], [_change(5, 2, "update", 9, "ASSAULT")]]
    for rows in batches:
        spark.createDataFrame(rows, REVISION_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        live.start_revision_merge(spark, landing, root, progress, buckets=4).awaitTermination()
    store = Store(spark, root)
    assert store.tables["incidents"]["parts"] == first
    assert sorted(r["id"] for r in store.read("incident_updates").collect()) == [1, 2, 2, 3]
    types = {r["id"]: r["primary_type"] for r in live.current_table(spark, root).collect()}
    assert len(types) == 40 and [types[i] for i in (1, 2, 3, 4)] == ["ARSON", "ASSAULT", "ROBBERY", "THEFT"]


def test_the_board_stores_only_changed_contributions(spark, tmp_path):
    root, landing, progress = (str(tmp_path / name) for name in ("store", "landing", "progress"))
    board.initialize_board(raw_frame(spark, [raw_row(i) for i in range(1, 41)]), root, buckets=4)
    first = dict(Store(spark, root).tables["contributions"]["parts"])
    text = '{},HA1,01/05/2022 10:00:00 AM,001XX N TEST ST,0820,THEFT,RETAIL,STREET,false,false,0832,{},1,2,06,1.0,2.0,2022,{},41.8,-87.7,"(41.8, -87.7)"'
    late, early = "02/01/2025 10:00:00 AM", "01/01/2020 10:00:00 AM"
    for k, rows in enumerate([[(1, 9, late), (2, 9, early)], [(1, 9, early), (50, 9, late)], [(50, 8, late)]]):
        lines = [(f"{k}.csv", n, text.format(*row)) for n, row in enumerate(rows, 2)]
        spark.createDataFrame(lines, board.LINES).coalesce(1).write.mode("append").parquet(landing)
        board.start_board(spark, landing, root, progress, buckets=4).awaitTermination()
    store = Store(spark, root)
    assert store.tables["contributions"]["parts"] == first
    assert sorted(r["id"] for r in store.read("contribution_updates").collect()) == [1, 50, 50]
    assert {r["district"]: r["incidents"] for r in board.board_table(spark, root).collect()} == {8: 40, 9: 1}
