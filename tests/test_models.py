import datetime as dt
import math

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from blotter.models import classifier as clf
from blotter.models import forecast as fc
from blotter.operators.clean import clean_incidents
from blotter.plans import catalog
from tests.rows import raw_frame, raw_row


def test_stratified_split_exact_counts(spark):
    rows = [(i, i % 24, i % 7, 1, 0, 5, t, 0) for t, n in [("A", 101), ("B", 7), ("C", 1)] for i in range(n)]
    ds = spark.createDataFrame(rows, "id long, hour int, day_of_week int, month int, is_weekend int, severity_level int, primary_type string, label_index int")
    a = {(r["primary_type"], r["split"]): r["c"] for r in clf.stratified_split(ds).groupBy("primary_type", "split").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert a[("A", "test")] == math.ceil(0.2 * 101) and a[("B", "test")] == 2 and a[("C", "test")] == 1
    again = clf.stratified_split(ds.repartition(3)).where("split = 'test'").select("id", "primary_type")
    first = clf.stratified_split(ds).where("split = 'test'").select("id", "primary_type")
    assert again.exceptAll(first).count() == 0


def test_forecast_features_documented_example(spark):
    start = dt.date(2022, 1, 1)
    daily = spark.createDataFrame([(start + dt.timedelta(days=i), i + 1) for i in range(40)], "date date, crime_count long")
    daily = daily.withColumns({"day_of_year": F.dayofyear("date"), "day_of_week": F.weekday("date"), "month": F.month("date"),
                               "week": F.weekofyear("date"), "is_weekend": (F.weekday("date") >= 5).cast("int")})
    out = fc.forecast_features(daily).orderBy("date").collect()
    assert len(out) == 10 and out[0]["lag_30"] == 1 and out[0]["rolling_mean_7"] == 28 and out[0]["rolling_mean_30"] == 16.5


def test_regression_metrics_and_report(spark):
    pred = spark.createDataFrame([(10, 8.0), (20, 22.0)], "actual long, predicted double")
    m = fc.regression_metrics(pred).first()
    assert abs(m["rmse"] - 2.0) < 1e-9 and abs(m["mape"] - 15.0) < 1e-9 and abs(m["r2"] - (1 - 8 / 50)) < 1e-9
    p = spark.createDataFrame([(1, "a", "a"), (2, "a", "b"), (3, "b", "b")], "id long, actual string, predicted string")
    r = {x["label"]: x for x in clf.classification_report(p).collect()}
    assert r["accuracy"]["precision"] == 2 / 3 and r["a"]["recall"] == 0.5 and r["b"]["precision"] == 0.5
    assert r["weighted avg"]["support"] == 3


def test_leak_free_features_use_only_earlier_days(spark):
    start = dt.date(2022, 1, 1)
    rows = spark.createDataFrame([(start + dt.timedelta(days=i), i + 1) for i in range(40) if i != 35], "date date, crime_count long")
    daily = fc.gap_filled_counts(rows.selectExpr("cast(date as timestamp_ntz) as date", "crime_count").selectExpr("date", "explode(sequence(1, cast(crime_count as int))) as x").drop("x"))
    out = {r["date"]: r for r in fc.leak_free_features(daily).collect()}
    first = out[start + dt.timedelta(days=30)]
    assert first["lag_1"] == 30 and first["lag_30"] == 1 and first["rolling_mean_7"] == 27 and first["rolling_mean_30"] == 15.5
    gap_next = out[start + dt.timedelta(days=36)]
    assert gap_next["lag_1"] == 0  # the missing day counts as zero


def test_an_exported_classifier_predicts_as_the_trained_one(spark, tmp_path, monkeypatch):
    """Types made up for the test, told apart by the hour alone."""
    rows = [raw_row(i, date=f"01/{1 + i % 28:02d}/2022 {1 + i % 5:02d}:00:00 AM", ptype=f"TYPE {'ABCDE'[i % 5]}") for i in range(1000)]
    clean = clean_incidents(raw_frame(spark, rows))
    small = clf.forest
    monkeypatch.setattr(clf, "forest", lambda features, seed: Pipeline(stages=[small(features, seed).getStages()[0], small(features, seed).getStages()[1].setNumTrees(5).setMaxDepth(5)]))
    pred, _, _ = clf.train_and_predict(clean, str(tmp_path / "fitted"))
    clf.copy_classifier(spark, str(tmp_path / "fitted"), str(tmp_path / "export"))
    found = clf.predict_types(clf.classifier_dataset(clean), str(tmp_path / "export"))
    assert found.count() == 1000 and found.where("predicted <> primary_type").count() == 0
    assert pred.count() > 150 and pred.where("actual <> predicted").count() == 0


def test_the_raw_file_check_writes_its_reports(spark, small_dir, tmp_path):
    catalog.data_check_job(spark, small_dir, str(tmp_path))
    sizes = {name: spark.read.option("header", True).csv(str(tmp_path / name)).count() for name in ("raw_data_check", "column_profile", "top_types", "preview")}
    assert sizes == {"raw_data_check": 1, "column_profile": 22, "top_types": 15, "preview": 5}


def test_bundles_hold_every_training_row_and_stay_small(spark):
    rows = spark.createDataFrame([(0.5, 1.0)] * 23 + [(0.5, 0.0)] * 2 + [(1.5, 0.0)], "z_hour double, label_index double")
    found = clf.bundle_equal_rows(rows, ["z_hour", "label_index"], most=10).collect()
    weights = {key: sorted(r["weight"] for r in found if (r["z_hour"], r["label_index"]) == key) for key in [(0.5, 1.0), (0.5, 0.0), (1.5, 0.0)]}
    assert weights == {(0.5, 1.0): [2.0] * 1 + [3.0] * 7, (0.5, 0.0): [2.0], (1.5, 0.0): [1.0]}


def test_a_forest_of_bundled_rows_keeps_small_groups_apart(spark, monkeypatch):
    """Six equal rows are a single bundle, yet enough for a side of a split; four are not."""
    one_tree = clf.forest
    monkeypatch.setattr(clf, "FIT_ROWS", 20)
    monkeypatch.setattr(clf, "forest", lambda features, seed: Pipeline(stages=[one_tree(features, seed).getStages()[0], one_tree(features, seed).getStages()[1].setNumTrees(1).setBootstrap(False)]))
    for few, leaves in ((6, 2), (4, 1)):
        rows = spark.createDataFrame([(0.0, 0.0)] * 200 + [(1.0, 1.0)] * few, "z_hour double, label_index double")
        assert (clf.fit_forest(rows, ["hour"]).stages[-1].trees[0].numNodes + 1) // 2 == leaves


def test_models_need_only_their_columns_of_the_clean_rows(spark, tmp_path, monkeypatch):
    raw = raw_frame(spark, [raw_row(i, date=f"01/{1 + i % 28:02d}/2022 10:00:00 AM", lat=None if i % 9 == 0 else 41.8) for i in range(150)])
    raw.unionByName(raw.limit(20)).write.parquet(str(tmp_path / "incident_reports.parquet"))
    written, given = [], []
    stage = catalog._stage
    monkeypatch.setattr(catalog, "_stage", lambda s, d, name, *a: written.append(name) or stage(s, d, name, *a))
    monkeypatch.setattr(clf, "train_and_predict", lambda rows, *_, **__: given.append(rows) or 1 / 0)
    with pytest.raises(ZeroDivisionError):
        catalog.feature_importance(spark, str(tmp_path))
    assert "clean" not in written
    whole = clean_incidents(raw).select(*given[0].columns)
    assert given[0].count() == 150 and given[0].exceptAll(whole).isEmpty()
