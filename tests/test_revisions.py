import datetime as dt

from blotter.operators import revisions as rev
from blotter.sources import export_lines
from blotter.sources.tables import REVISION_SCHEMA
from tests.rows import raw_frame, raw_row


def changes(spark, rows):
    return spark.createDataFrame(rows, REVISION_SCHEMA)


def ch(cid, id, kind, at, received=None, ptype="ROBBERY", arrest=True):
    at = dt.datetime.fromisoformat(at)
    return (cid, id, kind, at, received or at + dt.timedelta(hours=1), ptype, "ARMED", "0310", arrest, False, "STREET", "111", "1", 41.7, -87.7)


def test_apply_revisions(spark):
    raw = raw_frame(spark, [raw_row(1), raw_row(2), raw_row(3), raw_row(4, updated="bad text")])
    feed = changes(spark, [
        ch(10, 1, "update", "2022-01-07T00:00:00"), ch(11, 1, " UPDATE", "2022-01-08T00:00:00", ptype="theft"),
        ch(11, 1, " UPDATE", "2022-01-08T00:00:00", ptype="theft"),  # repeated delivery
        ch(12, 2, "delete", "2022-01-07T00:00:00"),
        ch(13, 3, "update", "2022-01-05T00:00:00"),  # older than the stored row: ignored
        ch(14, 4, "purge", "2022-01-07T00:00:00"), ch(15, 99, "update", "2022-01-07T00:00:00"),
    ])
    out = {r["id"]: r for r in rev.apply_incident_revisions(raw, feed).collect()}
    assert sorted(out) == [1, 3, 4]
    assert out[1]["primary_type"] == "theft" and out[1]["updated_on"] == "01/08/2022 12:00:00 AM"
    assert out[3]["primary_type"] == "THEFT" and out[4]["primary_type"] == "THEFT"
    hist = sorted((r["id"], r["version"], r["is_deleted"], r["primary_type"]) for r in rev.incident_version_history(raw, feed).collect())
    assert hist == [(1, 0, False, "THEFT"), (1, 1, False, "ROBBERY"), (1, 2, False, "theft"), (2, 0, False, "THEFT"),
                    (2, 1, True, "THEFT"), (3, 0, False, "THEFT"), (4, 0, False, "THEFT")]
    anomalies = {r["change_id"]: r["reasons"] for r in rev.revision_anomalies(raw, feed).collect()}
    assert anomalies == {11: ["duplicate_delivery"], 14: ["unknown_kind"], 15: ["orphan"]}


def test_export_lines_parse_and_reject(spark):
    header = export_lines.HEADER
    good = '5,HA1,01/05/2022 10:00:00 AM,"001XX N ""A"", ST",0820,THEFT,RETAIL,STREET,TRUE,false,0832,8,1,2,06,1.0,2.0,2022,01/06/2022 10:00:00 AM,41.8,-87.7,"(41.8, -87.7)"'
    lines = [(1, header), (2, good + "\r"), (3, ""), (4, header), (5, good.replace("TRUE", "Y")), (6, good[:40]),
             (7, "x" + good), (8, good.replace("41.8,", "unknown,", 1)), (9, good + ",EXTRA")]
    df = spark.createDataFrame([("f_00.csv", n, t) for n, t in lines], "file_name string, line_no int, line string")  # made up for the test
    ok = export_lines.ingest_export_files(df).collect()
    assert len(ok) == 1 and ok[0]["block"] == '001XX N "A", ST' and ok[0]["arrest"] is True and ok[0]["ward"] == "1"
    rej = {r["line_no"]: r["reason"] for r in export_lines.export_line_rejects(df).collect()}
    assert rej == {5: "bad_flag", 6: "field_count", 7: "bad_id", 8: "bad_number", 9: "field_count"}


def test_merge_extract_prefers_newer_and_exports(spark):
    raw = raw_frame(spark, [raw_row(1), raw_row(2)])
    ex = raw_frame(spark, [raw_row(1, arrest=True), raw_row(2, updated="01/01/2022 10:00:00 AM", arrest=True), raw_row(3)])
    ex = ex.selectExpr("'f.csv' as file_name", "1 as line_no", "*")
    out = {r["id"]: r for r in rev.merge_current(raw, ex).collect()}
    assert out[1]["arrest"] is True and out[2]["arrest"] is False and 3 in out
    status = {r["id"]: r["status"] for r in rev.export_upsert_classification(raw, ex).collect()}
    assert status == {1: "changed", 2: "changed", 3: "new"}
