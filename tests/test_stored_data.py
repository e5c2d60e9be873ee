"""Jobs that write, and rules for single values, on small inputs made up for the tests."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from blotter.functions import columns as C
from blotter.operators.graph import connected_components
from blotter.operators.reference_checks import offense_code_reconciliation
from blotter.plans import catalog
from blotter.session import read_if_exists
from blotter.sources import export_lines
from blotter.sources.releases import Store
from blotter.sources.tables import RAW_COLUMNS, REVISION_SCHEMA
from blotter.streaming import revisions as live


def test_a_second_ingest_of_the_same_files_adds_nothing(spark, small_dir, tmp_path):
    root = str(tmp_path / "raw")
    catalog.export_ingest_job(spark, small_dir, root)
    first = Store(spark, root).read("raw_incidents")
    catalog.export_ingest_job(spark, small_dir, root)
    assert first.columns == RAW_COLUMNS and first.count() == Store(spark, root).read("raw_incidents").count() > 0


def test_only_a_missing_path_counts_as_no_table(spark, tmp_path):
    assert read_if_exists(spark, str(tmp_path / "none")) is None
    (tmp_path / "empty").mkdir()
    with pytest.raises(AnalysisException):
        read_if_exists(spark, str(tmp_path / "empty"))


def test_very_long_export_lines_land_in_one_output(spark):
    values = ["1"] + [""] * 21
    quoted = ",".join([*values[:6], '"' + "a" * 100_000 + '"', *values[7:]])
    lines = spark.createDataFrame([("f", 2, quoted), ("f", 3, "," * 50_000), ("f", 4, ",".join(values) + "\r\r")], "file_name string, line_no int, line string")
    good = {r["line_no"]: r for r in export_lines.ingest_export_files(lines).collect()}
    bad = {r["line_no"] for r in export_lines.export_line_rejects(lines).collect()}
    assert set(good) == {2, 4} and bad == {3}
    assert len(good[2]["description"]) == 100_000 and good[4]["location"] == "\r"


def test_update_text_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        times = ["2022-03-13 02:30:05", "2022-01-02 00:00:00", "2022-01-02 12:59:59"]
        rows = spark.createDataFrame([(t,) for t in times], "t string").select(C.format_us_time(F.col("t").cast("timestamp_ntz")).alias("x")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r["x"] for r in rows] == ["03/13/2022 02:30:05 AM", "01/02/2022 12:00:00 AM", "01/02/2022 12:59:59 PM"]


def test_only_short_offense_codes_are_padded(spark):
    raw = spark.createDataFrame([("820", "THEFT"), ("08201", "THEFT")], "iucr string, primary_type string")
    codes = spark.createDataFrame([("0820", "THEFT", True)], "iucr string, primary_type string, active boolean")
    assert {r["iucr"]: r["status"] for r in offense_code_reconciliation(raw, codes).collect()} == {"820": "padded_code", "08201": "unknown_code"}


def test_long_chains_are_one_component(spark):
    links = spark.range(400).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst")).union(spark.createDataFrame([(900, 901)], "src long, dst long"))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(401), 0), 900: 900, 901: 900}


def test_window_counts_do_not_depend_on_arrival_order(spark, tmp_path):
    day = dt.datetime(2022, 5, 1)
    rows = [(i, i, "update", day + dt.timedelta(days=i), day + dt.timedelta(days=i + (8 if i == 3 else 0), hours=1)) for i in range(40)]
    names = ["change_id", "id", "change_kind", "changed_at", "received_at"]
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REVISION_SCHEMA.fields if f.name in names)
    for k, part in enumerate((rows[20:], rows[:20], rows[:5])):  # the later half lands first, five changes twice
        frame = spark.createDataFrame([{n: v for n, v in zip(names, r)} for r in part], kinds)
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in REVISION_SCHEMA.fields if f.name not in names]
        frame.select("*", *missing).coalesce(1).write.parquet(str(tmp_path / "in" / f"{k}"))
    live.start_activity_windows(spark, str(tmp_path / "in" / "*"), str(tmp_path / "out"), str(tmp_path / "progress")).awaitTermination()
    assert live.activity_windows_table(spark, str(tmp_path / "out")).agg(F.sum("changes")).first()[0] == 39
