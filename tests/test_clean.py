from pyspark.sql import functions as F

from blotter.operators import clean as co
from blotter.sources import tables
from tests.rows import raw_frame, raw_row


def test_clean_steps_on_odd_rows(spark):
    rows = [raw_row(1), raw_row(1),  # an exact copy
            raw_row(2, date="02/30/2022 01:00:00 AM"),  # impossible date
            raw_row(3, ptype=None),  # missing type
            raw_row(4, ptype=" theft ", place=None, arrest=None, lat=None, lon=None, district="x"),
            raw_row(5, ptype="NON-CRIMINAL", lat=45.0, lon=-87.7, district="12.0"),
            raw_row(6, date="2021-03-14T02:30:00", ptype="Theft", place="warehouse")]
    clean = co.clean_incidents(raw_frame(spark, rows), min_count=2)
    got = {r["id"]: r for r in clean.collect()}
    assert sorted(got) == [1, 4, 5, 6]
    assert got[4]["primary_type"] == "Theft" and got[4]["location_description"] == "Unknown"
    assert got[4]["arrest"] is False and got[4]["district"] == 0 and got[4]["has_valid_coords"] is False
    assert got[5]["primary_type"] == "Other Crimes" and got[5]["severity_level"] == 3 and got[5]["district"] == 12
    assert got[5]["has_valid_coords"] is False
    assert got[6]["hour"] == 2 and got[6]["location_category"] == "Residence" and got[6]["week_of_year"] == 10
    assert got[1]["severity_level"] == 5 and got[1]["is_high_severity"] == 0 and got[1]["day_name"] == "Wednesday"
    assert clean.columns == co.CLEAN_COLUMNS


def test_cleaning_audit_laws(spark, small_dir):
    raw = tables.read_incidents(spark, small_dir)
    a = co.cleaning_audit(raw).first()
    clean_n = co.clean_incidents(raw).count()
    assert a["raw_rows"] == raw.count()
    assert a["raw_rows"] == a["duplicates_removed"] + a["bad_dates_removed"] + a["missing_keys_removed"] + a["clean_rows"]
    assert a["clean_rows"] == a["no_coords"] + a["out_of_box"] + a["valid_coords"] == clean_n


def test_dedupe_keeps_latest_update(spark):
    rows = [raw_row(1, updated="01/06/2022 10:00:00 AM", arrest=False),
            raw_row(1, updated="02/06/2022 10:00:00 AM", arrest=True),
            raw_row(1, updated="garbage", arrest=False, desc="X"),
            raw_row(2)]
    clean = co.clean_incidents(raw_frame(spark, rows), min_count=1)
    cur = {r["id"]: r for r in co.dedupe_incident_versions(clean).collect()}
    assert cur[1]["arrest"] is True and len(cur) == 2
    rep = co.duplicate_id_report(clean).collect()
    assert len(rep) == 1 and rep[0]["versions"] == 3
    assert rep[0]["differing_columns"] == ["arrest", "description", "is_cleared", "updated_on"]


def test_normalize_offense_labels_pools_spellings(spark):
    rows = [raw_row(i, ptype=t) for i, t in enumerate(["THEFT", " theft ", "Theft", "ARSON"])]
    out = {r["raw_type"]: r for r in co.normalize_offense_labels(raw_frame(spark, rows), min_count=3).collect()}
    assert out[" theft "]["n"] == 3 and out["THEFT"]["final_label"] == "Theft"
    assert out["ARSON"]["final_label"] == "Other Crimes"


def test_geo_subset_inside_box(spark, small_dir):
    clean = co.clean_incidents(tables.read_incidents(spark, small_dir))
    geo = co.geo_subset(clean)
    bad = geo.where(~(F.col("latitude").between(41.6, 42.1) & F.col("longitude").between(-87.95, -87.5))).count()
    assert bad == 0 and geo.count() == clean.where("has_valid_coords").count()
