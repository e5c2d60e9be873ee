"""Ready-to-run jobs: each takes a Spark session and a data folder and returns a DataFrame.

The data folder holds the incident tables as Parquet (``incident_reports``,
``incident_revisions``, ``raw_extract_lines``, ``offense_codes``,
``police_beats``). Every function builds one lazy plan from those tables, so
Spark prunes columns, pushes filters into the scans and shares nothing through
the driver. The stages reused by many jobs are built by the helpers at the
top (raw -> clean -> current versions -> star rows -> star schema).
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from blotter import rules
from blotter.models import classifier as clf
from blotter.models import forecast as fc
from blotter.operators import approx, planning
from blotter.operators import clean as clean_ops
from blotter.operators import reference_checks as refc
from blotter.operators import revisions as rev
from blotter.operators import spatial
from blotter.operators import explore as eda
from blotter.operators import profile as prof
from blotter.operators import reports as rep
from blotter.operators import star as star_ops
from blotter.plans import incident_store
from blotter.session import scratch_path, stored
from blotter.sources import export_lines, files, tables, warehouse
from blotter.sources.releases import Store


# --- shared stages -----------------------------------------------------------------
#
# The clean table, the star rows and the star's report view are each computed
# once per session and data folder and written as Parquet under the shared
# checkpoint folder (``spark.checkpoint.dir``); later jobs read the written
# table. This is the production shape (clean once, load the warehouse once,
# run many reports), it cuts long lineages, and a lost executor only repeats
# work of the stage being written. Inputs are treated as immutable while a
# session runs.

_WRITTEN: dict[tuple[str, str, str], str] = {}


def _stage_key(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str, str]:
    return spark.sparkContext.applicationId, os.path.abspath(data_dir) if "://" not in data_dir else data_dir, name


def _stage(spark: SparkSession, data_dir: str, name: str, build, partition_by: str | None = None) -> DataFrame:
    key = _stage_key(spark, data_dir, name)
    path = _WRITTEN.get(key)
    if path is None:
        digest = hashlib.sha1("|".join(key).encode()).hexdigest()[:12]
        path = scratch_path(spark, f"stages/{name}-{digest}")
        writer = build().write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        _WRITTEN[key] = path
    return spark.read.parquet(path)


def _tag(text: str) -> str:
    """A path-safe tag for a parameter value (no spaces or colons in stage folder names)."""
    return hashlib.sha1(text.encode()).hexdigest()[:10]


def raw_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_incidents(spark, data_dir)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table, written once per session (partitioned by year) and read back in column order."""
    df = _stage(spark, data_dir, "clean", lambda: clean_ops.clean_incidents(raw_incidents(spark, data_dir)), "year")
    return df.select(*clean_ops.CLEAN_COLUMNS)


#: What the crime-type classifier, the volume forecaster and the hotspot clustering read of the clean table.
MODEL_COLUMNS = [
    "id", "date", "hour", "day_of_week", "month", "is_weekend", "primary_type", "severity_level", "updated_on", "latitude", "longitude", "has_valid_coords", "year",
]


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows with the columns that the models read; only these are computed, unless the whole clean table is there already."""
    if _stage_key(spark, data_dir, "clean") in _WRITTEN:
        return clean_table(spark, data_dir).select(*MODEL_COLUMNS)
    df = _stage(spark, data_dir, "model_rows", lambda: clean_ops.clean_incidents(raw_incidents(spark, data_dir)).select(*MODEL_COLUMNS), "year")
    return df.select(*MODEL_COLUMNS)


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ops.dedupe_incident_versions(clean_table(spark, data_dir))


def star_rows(spark: SparkSession, data_dir: str, as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    def build() -> DataFrame:
        return star_ops.load_window(current_versions(spark, data_dir), as_of=as_of)

    return _stage(spark, data_dir, f"star_rows-{_tag(as_of)}", build).select(*clean_ops.CLEAN_COLUMNS)


_STARS: dict[tuple[str, str, str], star_ops.Star] = {}


def star_schema(spark: SparkSession, data_dir: str, as_of: str = rules.DEFAULT_AS_OF) -> star_ops.Star:
    """The star schema over the written star rows; built once per session, data folder and as-of time."""
    key = (spark.sparkContext.applicationId, data_dir, as_of)
    if key not in _STARS:
        _STARS[key] = _build_star_schema(spark, data_dir, as_of)
    return _STARS[key]


def _build_star_schema(spark: SparkSession, data_dir: str, as_of: str) -> star_ops.Star:
    rows = star_rows(spark, data_dir, as_of)
    star = star_ops.build_star(rows, as_of=as_of)
    view = _stage(spark, data_dir, f"star_view-{_tag(as_of)}", lambda: star.view)
    return star_ops.Star(
        star.dim_date, star.dim_time, star.dim_crime_type, star.dim_location,
        view.select(*star_ops.FACT_COLUMNS), star.rejected, view,
    )


# --- cleaning ------------------------------------------------------------------------

def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean incident table: deduplicated, parsed, normalised and enriched."""
    return clean_table(spark, data_dir)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ops.calendar_features(raw_incidents(spark, data_dir))


def normalize_offense_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ops.normalize_offense_labels(raw_incidents(spark, data_dir))


def severity_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ops.severity_by_type(clean_table(spark, data_dir))


def categorize_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ops.categorize_locations(clean_table(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ops.cleaning_audit(raw_incidents(spark, data_dir))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ops.cleaning_summary(raw_incidents(spark, data_dir), clean_table(spark, data_dir))


def geo_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ops.geo_subset(clean_table(spark, data_dir))


def dedupe_incident_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_versions(spark, data_dir)


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ops.duplicate_id_report(clean_table(spark, data_dir))


# --- warehouse -----------------------------------------------------------------------

def load_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_rows(spark, data_dir)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table of the warehouse built from the star rows."""
    return star_schema(spark, data_dir).fact_incident


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_schema(spark, data_dir).dim_date


def dim_crime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_schema(spark, data_dir).dim_crime_type


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_schema(spark, data_dir).dim_location


def rejected_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_ops.rejected_facts(star_schema(spark, data_dir))


def star_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_ops.star_constraint_check(star_schema(spark, data_dir))


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_ops.load_counts(star_schema(spark, data_dir))


def latest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_ops.latest_incidents(star_schema(spark, data_dir))


def agg_crime_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_ops.agg_crime_statistics(star_schema(spark, data_dir))


def agg_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_ops.agg_hotspots(star_schema(spark, data_dir))


# --- reports -------------------------------------------------------------------------

def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.overall_kpis(star_schema(spark, data_dir))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.monthly_volume(star_schema(spark, data_dir))


def top_crime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.top_crime_types(star_schema(spark, data_dir))


def district_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.district_summary(star_schema(spark, data_dir))


def hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.hourly_pattern(star_schema(spark, data_dir))


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.weekday_pattern(star_schema(spark, data_dir))


def location_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.location_category_summary(star_schema(spark, data_dir))


def yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.yoy_change(star_schema(spark, data_dir))


def seasonal_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.seasonal_pattern(star_schema(spark, data_dir))


def arrest_rate_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.arrest_rate_by_time(star_schema(spark, data_dir))


def type_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.type_cooccurrence(star_schema(spark, data_dir))


def domestic_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.domestic_pattern(star_schema(spark, data_dir))


def high_risk_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.high_risk_beats(star_schema(spark, data_dir))


def daily_district_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.daily_district_series(star_schema(spark, data_dir))


def hourly_location_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.hourly_location_features(star_schema(spark, data_dir))


def district_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.district_priority(star_schema(spark, data_dir))


def patrol_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.patrol_schedule(star_schema(spark, data_dir))


def prevention_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.prevention_strategies(star_schema(spark, data_dir))


def resource_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.resource_reallocation(star_schema(spark, data_dir))


def export_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.export_daily(star_schema(spark, data_dir))


def export_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.export_geo(star_schema(spark, data_dir))


# --- raw-file checks -----------------------------------------------------------------

def raw_data_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.raw_data_check(raw_incidents(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.column_profile(raw_incidents(spark, data_dir))


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.date_coverage(raw_incidents(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.top_values(raw_incidents(spark, data_dir))


def geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.geo_coverage(raw_incidents(spark, data_dir))


def flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.flag_rates(raw_incidents(spark, data_dir))


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.completeness(raw_incidents(spark, data_dir))


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.quality_score(raw_incidents(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.preview_rows(raw_incidents(spark, data_dir))


# --- exploratory analysis ------------------------------------------------------------

def descriptive_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.descriptive_stats(clean_table(spark, data_dir))


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.type_distribution(clean_table(spark, data_dir))


def arrest_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.arrest_rate_by_type(clean_table(spark, data_dir))


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.severity_distribution(clean_table(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.monthly_trend(clean_table(spark, data_dir))


def weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.weekday_counts(clean_table(spark, data_dir))


def hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.hour_counts(clean_table(spark, data_dir))


def time_of_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.time_of_day_counts(clean_table(spark, data_dir))


def district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.district_counts(clean_table(spark, data_dir))


def location_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.location_category_counts(clean_table(spark, data_dir))


def geo_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.geo_sample(clean_ops.geo_subset(clean_table(spark, data_dir)))


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.density_grid(clean_ops.geo_subset(clean_table(spark, data_dir)))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.correlation_matrix(clean_table(spark, data_dir))


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.top_correlations(clean_table(spark, data_dir))


def eda_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.eda_summary(clean_table(spark, data_dir))


# --- models --------------------------------------------------------------------------

def classifier_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.classifier_dataset(clean_table(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.stratified_split(clf.classifier_dataset(clean_table(spark, data_dir))).select("id", "primary_type", "split")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.standardize_features(clf.classifier_dataset(clean_table(spark, data_dir)))


_FITTED: dict[tuple[str, str, str], tuple[str, str]] = {}


def _classifier_run(spark: SparkSession, data_dir: str, features: list[str] = clf.FEATURES, name: str = "type_classifier"):
    """Fit once per session and data folder; later calls reuse the saved model and written predictions."""
    key = (spark.sparkContext.applicationId, data_dir, name)
    model_dir = scratch_path(spark, f"models/{name}-{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}")
    if key not in _FITTED:
        rows = model_rows(spark, data_dir) if features == clf.FEATURES else clean_table(spark, data_dir)
        pred, _, _ = clf.train_and_predict(rows, model_dir, features=features)
        pred.write.mode("overwrite").parquet(os.path.join(model_dir, "test_predictions"))
        _FITTED[key] = (model_dir, os.path.join(model_dir, "test_predictions"))
    model_dir, pred_path = _FITTED[key]
    return spark.read.parquet(pred_path), PipelineModel.load(os.path.join(model_dir, "forest"))


def train_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row predictions of the crime-type forest, served by the saved and reloaded model."""
    return _classifier_run(spark, data_dir)[0]


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.classification_report(_classifier_run(spark, data_dir)[0])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    pred = _classifier_run(spark, data_dir)[0]
    return clf.confusion_matrix(pred, clf.top_types(model_rows(spark, data_dir)))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _classifier_run(spark, data_dir)[1]
    return clf.feature_importance(model, clf.FEATURES, spark)


def classify_type_without_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same forest without any feature derived from the type (no label leak)."""
    return _classifier_run(spark, data_dir, clf.SAFE_FEATURES, "type_classifier_safe")[0]


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.daily_counts(clean_table(spark, data_dir))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_features(fc.daily_counts(clean_table(spark, data_dir)))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.chronological_split(fc.forecast_features(fc.daily_counts(clean_table(spark, data_dir)))).select("date", "split").orderBy("date")


def _forecast_run(spark: SparkSession, data_dir: str):
    key = (spark.sparkContext.applicationId, data_dir, "volume_forecaster")
    model_dir = scratch_path(spark, f"models/volume_forecaster-{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}")
    if key not in _FITTED:
        rows = fc.chronological_split(fc.forecast_features(fc.daily_counts(model_rows(spark, data_dir))))
        pred, _ = fc.fit_and_predict(rows, model_dir=model_dir)
        pred.write.mode("overwrite").parquet(os.path.join(model_dir, "test_predictions"))
        _FITTED[key] = (model_dir, os.path.join(model_dir, "test_predictions"))
    model_dir, pred_path = _FITTED[key]
    return spark.read.parquet(pred_path).orderBy("date"), PipelineModel.load(os.path.join(model_dir, "booster"))


def forecast_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast_run(spark, data_dir)[0]


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.regression_metrics(_forecast_run(spark, data_dir)[0])


def forecast_district_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """One booster over all districts' rows; features are computed within each district."""
    keys = ("district",)
    clean = clean_table(spark, data_dir).where("district > 0")
    rows = fc.chronological_split(fc.forecast_features(fc.daily_counts(clean, keys), keys), keys=keys)
    feats = ["district"] + fc.FEATURES
    return fc.fit_and_predict(rows, feats, keys, _new_store(spark, "models/district_forecaster"))[0]


def forecast_without_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled daily counts of the star rows with features from earlier days only."""
    rows = fc.chronological_split(fc.leak_free_features(fc.gap_filled_counts(star_rows(spark, data_dir))))
    return fc.fit_and_predict(rows, model_dir=_new_store(spark, "models/honest_forecaster"))[0]


# --- hotspots and spatial checks -----------------------------------------------------

def recent_geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.recent_geo_points(clean_ops.geo_subset(clean_table(spark, data_dir)))


def detect_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = spatial.recent_geo_points(clean_ops.geo_subset(model_rows(spark, data_dir)))
    return spatial.dbscan(pts).select("id", "latitude", "longitude", "severity_level", "cluster")


def hotspot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.hotspot_summary(detect_hotspots(spark, data_dir))


def hotspot_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.hotspot_noise(detect_hotspots(spark, data_dir))


def hotspots_all_points(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = spatial.recent_geo_points(clean_ops.geo_subset(clean_table(spark, data_dir)), n=None)
    return spatial.dbscan(pts).select("id", "latitude", "longitude", "cluster")


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline metrics of the classifier, the forecaster and the hotspot clustering."""
    from pyspark.sql import functions as F

    rep_ = clf.classification_report(_classifier_run(spark, data_dir)[0])
    acc = rep_.where("label = 'accuracy'").select(F.lit("accuracy").alias("metric"), F.col("f1").alias("value"))
    wf1 = rep_.where("label = 'weighted avg'").select(F.lit("weighted_f1").alias("metric"), F.col("f1").alias("value"))
    cls = acc.unionByName(wf1).select(F.lit("crime_type_classifier").alias("model"), F.lit("random forest").alias("algorithm"), "metric", "value")
    m = fc.regression_metrics(_forecast_run(spark, data_dir)[0])
    reg = m.select(F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias("value")) for c in ("rmse", "r2", "mape")])))
    reg = reg.select(F.lit("volume_forecaster").alias("model"), F.lit("gradient boosting").alias("algorithm"), "metric", "value")
    hn = hotspot_noise(spark, data_dir)
    hot = hn.select(F.inline(F.array(
        F.struct(F.lit("clusters").alias("metric"), F.col("clusters").cast("double").alias("value")),
        F.struct(F.lit("noise_points").alias("metric"), F.col("noise_points").cast("double").alias("value")),
    )))
    hot = hot.select(F.lit("hotspot_clustering").alias("model"), F.lit("density clustering").alias("algorithm"), "metric", "value")
    return cls.unionByName(reg).unionByName(hot)


def nearest_beat_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    geo = clean_ops.geo_subset(clean_table(spark, data_dir))
    return spatial.nearest_beat_assignment(geo, tables.read_police_beats(spark, data_dir))


def near_repeat_burglaries(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = star_rows(spark, data_dir).where("primary_type = 'Burglary' AND has_valid_coords")
    return spatial.near_repeat_pairs(rows)


def offense_code_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return refc.offense_code_reconciliation(raw_incidents(spark, data_dir), tables.read_offense_codes(spark, data_dir))


def beat_district_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return refc.beat_district_consistency(clean_table(spark, data_dir), tables.read_police_beats(spark, data_dir))


def beat_incident_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return refc.beat_incident_density(star_rows(spark, data_dir), tables.read_police_beats(spark, data_dir))


def district_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return refc.district_daily_anomalies(star_rows(spark, data_dir))


# --- approximate aggregates ----------------------------------------------------------

def approx_distinct_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_blocks(star_rows(spark, data_dir))


def approx_daily_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_count_quantiles(rep.daily_district_series(star_schema(spark, data_dir)))


def approx_top_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_blocks(star_rows(spark, data_dir))


# --- change feed and exports ---------------------------------------------------------

def apply_incident_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.apply_incident_revisions(raw_incidents(spark, data_dir), tables.read_revisions(spark, data_dir))


def incident_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.incident_version_history(raw_incidents(spark, data_dir), tables.read_revisions(spark, data_dir))


def revision_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.revision_late_arrivals(tables.read_revisions(spark, data_dir))


def revision_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.revision_anomalies(raw_incidents(spark, data_dir), tables.read_revisions(spark, data_dir))


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_lines.ingest_export_files(tables.read_export_lines(spark, data_dir))


def export_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_lines.export_line_rejects(tables.read_export_lines(spark, data_dir))


def merge_extract_into_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    exports = export_lines.ingest_export_files(tables.read_export_lines(spark, data_dir))
    return rev.merge_current(raw_incidents(spark, data_dir), exports)


def export_upsert_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    exports = export_lines.ingest_export_files(tables.read_export_lines(spark, data_dir))
    return rev.export_upsert_classification(raw_incidents(spark, data_dir), exports)


# --- warehouse loads -----------------------------------------------------------------

def load_warehouse(spark: SparkSession, data_dir: str, out_path: str, as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    """The warehouse load job: checks, then replaces all seven tables and the rejects at once; returns row counts as stored."""
    return warehouse.write_star(star_schema(spark, data_dir, as_of), out_path, as_of)


def clean_job(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """The cleaning job: writes the clean table by year, the valid-coordinate subset and the summary CSV."""
    clean = clean_table(spark, data_dir)
    files.write_clean(clean, os.path.join(out_path, "clean_incidents"))
    files.write_geo_subset(clean, os.path.join(out_path, "geo_subset"))
    summary = clean_ops.cleaning_summary(raw_incidents(spark, data_dir), clean)
    files.write_report_csv(summary, os.path.join(out_path, "cleaning_summary"))
    return summary


def report_job(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Writes the dashboard extracts, the two aggregate warehouse tables and the exploratory summary CSV."""
    star = star_schema(spark, data_dir)
    files.write_extract(rep.export_daily(star), os.path.join(out_path, "export_daily"))
    files.write_extract(rep.export_geo(star), os.path.join(out_path, "export_geo"))
    files.write_extract(star_ops.agg_crime_statistics(star), os.path.join(out_path, "agg_crime_statistics"))
    files.write_extract(star_ops.agg_hotspots(star), os.path.join(out_path, "agg_hotspots"))
    files.write_report_csv(eda.eda_summary(clean_table(spark, data_dir)), os.path.join(out_path, "eda_summary"))


def save_hotspots(labelled: DataFrame, out_path: str) -> None:
    """Write clustered points and, from the written points, the summary of their clusters."""
    labelled.write.mode("overwrite").parquet(os.path.join(out_path, "hotspot_points"))
    points = labelled.sparkSession.read.parquet(os.path.join(out_path, "hotspot_points"))
    files.write_report_csv(spatial.hotspot_summary(points), os.path.join(out_path, "hotspot_summary"))


def data_check_job(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """The raw-file check before anything else runs: summary row, column profile, commonest types and a preview, each as a small CSV."""
    summary = raw_data_check(spark, data_dir)
    reports = {"raw_data_check": summary, "column_profile": column_profile(spark, data_dir), "top_types": top_values(spark, data_dir), "preview": preview_rows(spark, data_dir)}
    for name, report in reports.items():
        files.write_report_csv(report, os.path.join(out_path, name))
    return summary


def model_job(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Trains both models and clusters hotspots; writes every report next to the saved models."""
    pred, model = _classifier_run(spark, data_dir)
    clf.copy_classifier(spark, _FITTED[spark.sparkContext.applicationId, data_dir, "type_classifier"][0], os.path.join(out_path, "type_classifier"))
    safe = clf.classification_report(classify_type_without_severity(spark, data_dir))
    files.write_report_csv(safe, os.path.join(out_path, "classification_report_without_severity"))
    files.write_report_csv(clf.classification_report(pred), os.path.join(out_path, "classification_report"))
    files.write_report_csv(clf.confusion_matrix(pred, clf.top_types(clean_table(spark, data_dir))), os.path.join(out_path, "confusion_matrix"))
    files.write_report_csv(clf.feature_importance(model, clf.FEATURES, spark), os.path.join(out_path, "feature_importance"))
    fpred, fmodel = _forecast_run(spark, data_dir)
    fmodel.write().overwrite().save(os.path.join(out_path, "volume_forecaster"))
    files.write_report_csv(fc.regression_metrics(fpred), os.path.join(out_path, "regression_metrics"))
    save_hotspots(detect_hotspots(spark, data_dir), out_path)
    every = spatial.recent_geo_points(clean_ops.geo_subset(clean_table(spark, data_dir)), n=None)
    save_hotspots(spatial.dbscan(every).select("id", "latitude", "longitude", "severity_level", "cluster"), os.path.join(out_path, "all_points"))
    summary = model_summary(spark, data_dir)
    files.write_report_csv(summary, os.path.join(out_path, "model_summary"))
    return summary


def export_ingest_job(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Appends valid export lines to the raw rows of an incident store; a rerun over the same files adds nothing."""
    return incident_store.ingest(spark, root, tables.read_export_lines(spark, data_dir))


def _new_store(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def load_star_warehouse_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse into a new store and count what each stored table holds."""
    return load_warehouse(spark, data_dir, _new_store(spark, "warehouse"))


def nightly_incident_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge exports and change feed into a store of the raw incidents; every incident inserted, changed or deleted."""
    root = _new_store(spark, "incidents")
    incident_store.create(raw_incidents(spark, data_dir), root)
    return incident_store.update(spark, root, tables.read_export_lines(spark, data_dir), tables.read_revisions(spark, data_dir))


def incremental_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, then carry the change feed into it; only facts that the changes affect are built again."""
    root = _new_store(spark, "incidents")
    incident_store.create(raw_incidents(spark, data_dir), root)
    incident_store.update(spark, root, changes=tables.read_revisions(spark, data_dir))
    return Store(spark, root).read("fact_incident").select(*warehouse.REFRESH_COLUMNS)


# --- further planning views ----------------------------------------------------------

def beat_workload_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity-weighted workload of each beat and its share of the district's workload."""
    return rep.beat_workload_share(star_schema(spark, data_dir))


def beat_response_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.beat_response_priority(star_rows(spark, data_dir), tables.read_police_beats(spark, data_dir))


def incident_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.incident_concentration(star_rows(spark, data_dir))


def time_to_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.time_to_clearance(raw_incidents(spark, data_dir), tables.read_revisions(spark, data_dir))


def forecast_coming_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected incidents per district for the 28 days after the last known one, with a likely range."""
    return fc.forecast_coming_weeks(star_rows(spark, data_dir), _new_store(spark, "models/coming_weeks"))


def hotspot_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly incidents and mean severity of each hotspot cluster over all valid points."""
    pts = spatial.recent_geo_points(clean_ops.geo_subset(clean_table(spark, data_dir)), n=None)
    return spatial.hotspot_monthly_activity(spatial.dbscan(pts))
