"""Daily incident-volume forecasting with lag and rolling features.

Daily counts are a grouped aggregate of the incidents; everything after that
runs over one row per day (or per district and day), a table bounded by the
calendar, so ordered windows over it are cheap. The model is MLlib's
gradient-boosted regression trees.

The default features follow the original design: lags count rows, not days,
and the rolling frames include the day being predicted, which leaks the
target. ``leak_free_features`` fills calendar gaps with zero and looks only
at earlier days; use it for real forecasts.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import checkpoint_dir

CALENDAR = ["day_of_year", "day_of_week", "month", "week", "is_weekend"]
LAGS = (1, 7, 14, 30)
FEATURES = CALENDAR + [f"lag_{k}" for k in LAGS] + ["rolling_mean_7", "rolling_std_7", "rolling_mean_30"]


def _calendar(date: Column) -> dict[str, Column]:
    dow = F.weekday(date)
    return {
        "day_of_year": F.dayofyear(date),
        "day_of_week": dow,
        "month": F.month(date),
        "week": F.weekofyear(date),
        "is_weekend": (dow >= 5).cast("int"),
    }


def daily_counts(clean: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Incident count per present calendar date (and per key), with calendar attributes."""
    g = clean.groupBy(*keys, F.to_date("date").alias("date")).agg(F.count(F.lit(1)).alias("crime_count"))
    return g.withColumns(_calendar(F.col("date"))).select(*keys, "date", "crime_count", *CALENDAR).orderBy(*keys, "date")


def lag_features(daily: DataFrame, lags: tuple[int, ...] = LAGS, keys: tuple[str, ...] = ()) -> DataFrame:
    """``lag_k``: the count ``k`` rows earlier (per key). On a gap-filled series rows are days."""
    w = Window.partitionBy(*keys).orderBy("date")
    return daily.withColumns({f"lag_{k}": F.lag("crime_count", k).over(w) for k in lags})


def rolling_features(daily: DataFrame, include_current: bool = True, keys: tuple[str, ...] = ()) -> DataFrame:
    """Trailing 7-row mean and sample deviation and 30-row mean, NULL until the frame is full.

    With ``include_current`` (the original design) the frame ends at the row
    itself, so the target leaks into its own features; without it the frame
    covers only the rows before.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    end = 0 if include_current else -1
    f7 = w.rowsBetween(end - 6, end)
    f30 = w.rowsBetween(end - 29, end)
    full7 = F.count("crime_count").over(f7) == 7
    return daily.withColumns({
        "rolling_mean_7": F.when(full7, F.avg("crime_count").over(f7)),
        "rolling_std_7": F.when(full7, F.stddev_samp("crime_count").over(f7)),
        "rolling_mean_30": F.when(F.count("crime_count").over(f30) == 30, F.avg("crime_count").over(f30)),
    })


def forecast_dataset(daily: DataFrame, include_current: bool = True, keys: tuple[str, ...] = ()) -> DataFrame:
    """The 12 features and the target, complete rows only (the first 30 rows per key fall away)."""
    out = rolling_features(lag_features(daily, keys=keys), include_current, keys)
    feats = [f"lag_{k}" for k in LAGS] + ["rolling_mean_7", "rolling_std_7", "rolling_mean_30"]
    out = out.dropna(subset=feats)
    return out.select(*keys, "date", *CALENDAR, *feats, "crime_count")


def forecast_features(daily: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Lags of 1, 7, 14 and 30 rows and trailing 7- and 30-row statistics that include the day itself."""
    return forecast_dataset(daily, include_current=True, keys=keys)


def gap_filled_counts(rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Daily counts for every date from the first to the last (per key), 0 where none."""
    counts = rows.groupBy(*keys, F.to_date("date").alias("date")).agg(F.count(F.lit(1)).alias("crime_count"))
    span = counts.groupBy(*keys).agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    days = span.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    filled = days.join(counts, [*keys, "date"], "left").withColumn("crime_count", F.coalesce("crime_count", F.lit(0)).cast("bigint"))
    return filled.withColumns(_calendar(F.col("date")))


def leak_free_features(daily: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """On a gap-filled series: lags in days and statistics over the 7 or 30 days before the target day."""
    return forecast_dataset(daily, include_current=False, keys=keys)


def chronological_split(rows: DataFrame, train: float = 0.8, keys: tuple[str, ...] = ()) -> DataFrame:
    """First ``floor(train * N)`` dates (per key) are 'train', the rest 'test'."""
    w = Window.partitionBy(*keys).orderBy("date")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return rows.withColumn("split", F.when(F.row_number().over(w) <= F.floor(n * F.lit(train)), "train").otherwise("test"))


def booster(features: list[str], seed: int = 42) -> Pipeline:
    """The fixed booster: squared loss, 100 trees, rate 0.1, depth 5, seed 42."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=[f"f_{f}" for f in features], outputCol="features"),
        GBTRegressor(labelCol="label", featuresCol="features", maxIter=100, stepSize=0.1, maxDepth=5, seed=seed, lossType="squared", maxBins=64),
    ])


def fit_and_predict(
    rows: DataFrame, features: list[str] = FEATURES, keys: tuple[str, ...] = (), model_dir: str | None = None, seed: int = 42
) -> tuple[DataFrame, PipelineModel]:
    """Train on the 'train' rows, predict the 'test' rows (actual, predicted per date)."""
    data = rows.withColumn("label", F.col("crime_count").cast("double"))
    data = data.withColumns({f"f_{f}": F.col(f).cast("double") for f in features})
    # One row per calendar day (and key): a table bounded by the calendar, not by
    # the incident volume. It is checkpointed once into a single partition, so the
    # hundred boosting rounds read a materialised copy with one task per pass.
    checkpoint_dir(rows.sparkSession)
    data = data.coalesce(1).checkpoint()
    model = booster(features, seed).fit(data.where(F.col("split") == "train"))
    if model_dir is not None:
        model.write().overwrite().save(os.path.join(model_dir, "booster"))
        model = PipelineModel.load(os.path.join(model_dir, "booster"))
    pred = model.transform(data.where(F.col("split") == "test"))
    return pred.select(*keys, "date", F.col("crime_count").alias("actual"), F.col("prediction").alias("predicted")).orderBy(*keys, "date"), model


AHEAD = ["district", *CALENDAR, "level", "same_weekday", "expected"]


def _known_before(rows: DataFrame, last_day: Column, horizon: int) -> DataFrame:
    """A row per district and day up to ``horizon`` days after ``last_day``, with features that were known ``horizon`` days before.

    ``level`` is the mean of four weeks, ``same_weekday`` that of four equal
    weekdays, and ``expected`` the level corrected by how the whole city went
    from the same weeks to the same days a year earlier.
    """
    counts = rows.groupBy("district", F.to_date("date").alias("date")).agg(F.count(F.lit(1)).alias("crime_count"))
    span = counts.groupBy("district").agg(F.min("date").alias("_from")).select("district", F.explode(F.sequence("_from", F.date_add(last_day, horizon))).alias("date"))
    daily = span.join(counts, ["district", "date"], "left").withColumn("crime_count", F.when(F.col("date") <= last_day, F.coalesce("crime_count", F.lit(0))))

    def mean(by: Window, first: int, last: int) -> Column:
        return F.avg("crime_count").over(by.rowsBetween(first, last))

    city = daily.groupBy("date").agg(F.sum("crime_count").alias("crime_count"))
    days = Window.orderBy("date")  # one row per calendar day
    season = mean(days, -371, -357) / mean(days, -364 - horizon - 27, -364 - horizon)
    city = city.select("date", F.when(season.between(0.5, 2), season).otherwise(1.0).alias("_season"))
    own = Window.partitionBy("district").orderBy("date")
    weeks = [F.lag("crime_count", k).over(own) for k in range(-(-horizon // 7) * 7, -(-horizon // 7) * 7 + 28, 7)]
    daily = daily.withColumns({"level": mean(own, -horizon - 27, -horizon), "same_weekday": sum(weeks) / len(weeks), **_calendar(F.col("date"))})
    return daily.join(F.broadcast(city), "date").withColumn("expected", F.col("level") * F.col("_season"))


def forecast_coming_weeks(star_rows: DataFrame, model_dir: str, last_day: str | None = None, horizon: int = 28, coverage: float = 0.8) -> DataFrame:
    """``district, date, predicted, low, high`` for the ``horizon`` days after ``last_day`` (by default the last day with incidents).

    Every feature is known ``horizon`` days ahead, so no forecast is built on
    another one. The range comes from a model that did not see the last
    ``horizon`` known days: its errors there, in units of the square root of
    the forecast as counts scatter, show how wide a range holds ``coverage`` of
    the days. The final model learns from all known days and is saved.
    """
    checkpoint_dir(star_rows.sparkSession)
    rows = star_rows.where("district > 0")
    last = F.lit(last_day or rows.agg(F.to_date(F.max("date")).cast("string")).first()[0]).cast("date")
    rows = rows.where(F.to_date("date") <= last)
    data = _known_before(rows, last, horizon).fillna(0, ["level", "same_weekday", "expected"])
    # A row per district and day, bounded by the calendar, in one partition for the boosting rounds.
    data = data.withColumns({f"f_{f}": F.col(f).cast("double") for f in AHEAD} | {"label": F.col("crime_count").cast("double")}).coalesce(1).checkpoint()
    known, held = data.where(F.col("date") <= last), F.col("date") > F.date_sub(last, horizon)

    def predicted(model: PipelineModel, days: DataFrame) -> DataFrame:
        return model.transform(days).select("district", "date", "label", F.greatest("prediction", F.lit(0.0)).alias("predicted"))

    scatter = F.sqrt(F.greatest("predicted", F.lit(0.1)))
    tails = [(1 - coverage) / 2, (1 + coverage) / 2]
    learned, unseen = known.where(~held), known.where(held)
    low, high = None, None
    if not learned.isEmpty():
        errors = predicted(booster(AHEAD).fit(learned), unseen).select(((F.col("label") - F.col("predicted")) / scatter).alias("e"))
        low, high = errors.agg(F.percentile("e", F.array(*map(F.lit, tails)))).first()[0] or (None, None)
    if known.isEmpty():
        return data.select("district", "date", *[F.lit(0.0).alias(c) for c in ("predicted", "low", "high")])
    booster(AHEAD).fit(known).write().save(model_dir)
    out = predicted(PipelineModel.load(model_dir), data.where(F.col("date") > last))
    low, high = min(low if low is not None else -1.3, 0.0), max(high if high is not None else 1.3, 0.0)
    return out.select("district", "date", "predicted", F.greatest(F.lit(0.0), F.col("predicted") + low * scatter).alias("low"), (F.col("predicted") + high * scatter).alias("high"))


def regression_metrics(pred: DataFrame) -> DataFrame:
    """RMSE, R squared and mean absolute percentage error over the predicted rows."""
    g = pred.agg(
        F.avg((F.col("actual") - F.col("predicted")) ** 2).alias("_mse"),
        F.sum((F.col("actual") - F.col("predicted")) ** 2).alias("_sse"),
        F.var_pop("actual").alias("_var"), F.count(F.lit(1)).alias("_n"),
        F.avg(F.abs(F.col("actual") - F.col("predicted")) / F.col("actual")).alias("_mape"),
    )
    return g.select(
        F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_var") > 0, 1 - F.col("_sse") / (F.col("_var") * F.col("_n"))).alias("r2"),
        (F.col("_mape") * 100).alias("mape"),
    )
