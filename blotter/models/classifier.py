"""Crime-type classifier on the commonest offense types.

Rows, split, scaling and forest are all Spark jobs: the stratified split
finds each class's cut-off from a bucketed histogram of seeded row keys (so
no window ever spans a whole class), the scaler parameters are one
aggregate, and the forest is MLlib's distributed random forest.

Severity is a function of the label, so the default feature set leaks the
label and its scores are inflated by design; ``SAFE_FEATURES`` is the honest
alternative.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter import rules
from blotter.session import checkpoint_dir

FEATURES = ["hour", "day_of_week", "month", "is_weekend", "severity_level"]
SAFE_FEATURES = ["hour", "day_of_week", "month", "is_weekend", "district", "location_category_index", "arrest_flag", "domestic_flag"]
SPLIT_BUCKETS = 1 << 16
#: Up to so many training rows are learned from one by one; more are bundled where they are equal.
FIT_ROWS = 500_000
#: So many bundles are held by one task at most; each takes about a kilobyte, for its draws and its place in every tree.
TASK_ROWS = 500_000
#: Training rows that each side of a split must hold at least.
MIN_NODE_ROWS = 5


def top_types(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` commonest types (ties to the smaller name) with their alphabetical index."""
    top = clean.groupBy("primary_type").agg(F.count(F.lit(1)).alias("_n")).orderBy(F.col("_n").desc(), "primary_type").limit(k)
    return top.select("primary_type", (F.row_number().over(Window.orderBy("primary_type")) - 1).cast("int").alias("label_index"))


def _location_index() -> Column:
    cats = [c for c, _ in rules.LOCATION_CATEGORIES] + [rules.OTHER_LOCATION]
    expr = None
    for i, c in enumerate(cats):
        expr = F.when(F.col("location_category") == c, i) if expr is None else expr.when(F.col("location_category") == c, i)
    return expr.otherwise(len(cats))


def classifier_dataset(clean: DataFrame, k: int = 5, extra: bool = False) -> DataFrame:
    """Clean rows of the top ``k`` types with the model features and label index.

    ``extra=True`` adds the non-leaking features (district, place category,
    arrest and domestic flags).
    """
    top = F.broadcast(top_types(clean, k))
    ds = clean.join(top, "primary_type")
    cols = ["id", "hour", "day_of_week", "month", "is_weekend", "severity_level", "primary_type", "label_index"]
    if extra:
        ds = ds.withColumns({
            "location_category_index": _location_index(),
            "arrest_flag": F.col("arrest").cast("int"),
            "domestic_flag": F.col("domestic").cast("int"),
        })
        cols += ["district", "location_category_index", "arrest_flag", "domestic_flag"]
    return ds.select(*cols)


def _uniform(seed: int, cols: list[str]) -> Column:
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_split(ds: DataFrame, label: str = "primary_type", test: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: exactly ``ceil(test * class rows)`` rows of each class are 'test'.

    Every row gets a seeded key from its content. Per class, a histogram of
    the keys over 2^16 buckets (a grouped count, no window over raw rows)
    locates the bucket holding the cut-off; only the few rows of that bucket
    are ranked to place the cut exactly. The result depends on seed and row
    content only, never on partitioning or order.
    """
    cols = ds.columns
    keyed = ds.withColumn("_u", _uniform(seed, cols)).withColumn("_b", F.floor(F.col("_u") * SPLIT_BUCKETS).cast("long"))
    hist = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumns({"_cum": F.sum("_c").over(w), "_tot": F.sum("_c").over(Window.partitionBy(label))})
    hist = hist.withColumn("_need", F.ceil(F.col("_tot") * F.lit(test)).cast("long"))
    cut = hist.where((F.col("_cum") >= F.col("_need")) & (F.col("_cum") - F.col("_c") < F.col("_need")))
    cut = cut.select(label, F.col("_b").alias("_cut_b"), (F.col("_need") - (F.col("_cum") - F.col("_c"))).alias("_take"))
    x = keyed.join(F.broadcast(cut), label, "left")
    inside = x.where(F.col("_b") == F.col("_cut_b"))
    rank_w = Window.partitionBy(label).orderBy("_u", *[F.col(c).asc_nulls_first() for c in cols])
    inside = inside.withColumn("split", F.when(F.row_number().over(rank_w) <= F.col("_take"), "test").otherwise("train"))
    outside = x.where(~F.coalesce(F.col("_b") == F.col("_cut_b"), F.lit(False))).withColumn(
        "split", F.when(F.col("_cut_b").isNotNull() & (F.col("_b") < F.col("_cut_b")), "test").otherwise("train")
    )
    return inside.unionByName(outside).select(*cols, "split")


def standardize_features(train: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Mean and population standard deviation of each feature over the training rows."""
    g = train.agg(*[x for f in features for x in (F.avg(f).alias(f"_m_{f}"), F.stddev_pop(f).alias(f"_s_{f}"))])
    arr = F.array(*[
        F.struct(F.lit(i).alias("_o"), F.lit(f).alias("feature"), F.col(f"_m_{f}").cast("double").alias("mean"), F.col(f"_s_{f}").cast("double").alias("std"))
        for i, f in enumerate(features)
    ])
    return g.select(F.inline(arr)).orderBy("_o").drop("_o")


def apply_scaling(df: DataFrame, params: DataFrame, features: list[str]) -> DataFrame:
    """Replace each feature by its z-score (0 when the deviation is 0), using a one-row broadcast."""
    wide = params.groupBy().pivot("feature", features).agg(F.first(F.struct("mean", "std")))
    x = df.crossJoin(F.broadcast(wide.select(*[F.col(f).alias(f"_p_{f}") for f in features])))
    z = {
        f: F.when(F.col(f"_p_{f}.std") > 0, (F.col(f).cast("double") - F.col(f"_p_{f}.mean")) / F.col(f"_p_{f}.std")).otherwise(F.lit(0.0))
        for f in features
    }
    return x.withColumns({f"z_{f}": c for f, c in z.items()}).drop(*[f"_p_{f}" for f in features])


def bundle_equal_rows(rows: DataFrame, cols: list[str], most: int = FIT_ROWS) -> DataFrame:
    """``cols`` and ``weight``: every row, equal ones joined to bundles of ``weight`` rows.

    A bundle holds at most ``ceil(rows / most)`` rows, so there are about
    ``most`` bundles and one for each distinct row. A forest draws whole bundles
    for a tree; a common row is in many of them, so it is drawn about as
    often as if its copies were drawn one by one.
    """
    checkpoint_dir(rows.sparkSession)
    counted = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    size = max(1, -(-(counted.agg(F.sum("_n")).first()[0] or 0) // most))
    parts = F.ceil(F.col("_n") / size).cast("int")
    bundles = counted.select(*cols, "_n", parts.alias("_parts"), F.explode(F.sequence(F.lit(1), parts)).alias("_part"))
    return bundles.select(*cols, (F.floor(F.col("_n") / F.col("_parts")) + (F.col("_part") <= F.col("_n") % F.col("_parts")).cast("int")).cast("double").alias("weight"))


def fit_forest(rows: DataFrame, features: list[str], seed: int = 42) -> PipelineModel:
    """Fit the forest on all scaled rows; of many rows, equal ones are bundled, so time and memory follow the distinct rows."""
    cols = [*[f"z_{f}" for f in features], "label_index"]
    rows = rows.select(*cols).checkpoint()
    pipeline, total = forest(features, seed), rows.count()
    if total <= FIT_ROWS:
        return pipeline.fit(rows)
    bundles = bundle_equal_rows(rows, cols, FIT_ROWS).checkpoint()
    trees = pipeline.getStages()[-1]
    # A bundle counts as its rows, also where a split has to leave enough of them on each side.
    by_weight = {trees.weightCol: "weight", trees.minInstancesPerNode: 1, trees.minWeightFractionPerNode: (MIN_NODE_ROWS - 0.5) / total}
    # Every task sends statistics of all nodes of a level, so there are no more tasks than run at once, unless memory needs them.
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-bundles.count() // TASK_ROWS))
    return pipeline.fit(bundles.repartition(tasks).checkpoint(), by_weight)


def forest(features: list[str], seed: int = 42) -> Pipeline:
    """The fixed forest: 100 trees, depth 15, seed 42; MLlib's closest split guard to 10 rows per split."""
    assembler = VectorAssembler(inputCols=[f"z_{f}" for f in features], outputCol="features")
    rf = RandomForestClassifier(
        labelCol="label_index", featuresCol="features", numTrees=100, maxDepth=15, minInstancesPerNode=MIN_NODE_ROWS,
        seed=seed, predictionCol="prediction", probabilityCol="probability", rawPredictionCol="raw",
        # Execution settings only (the fitted forest is the same): more node statistics per pass
        # over the data, and node ids cached between levels, halve the passes for deep trees.
        maxMemoryInMB=1024, cacheNodeIds=True, checkpointInterval=10,
    )
    return Pipeline(stages=[assembler, rf])


def train_and_predict(
    clean: DataFrame, model_dir: str | None = None, features: list[str] = FEATURES, k: int = 5, seed: int = 42
) -> tuple[DataFrame, PipelineModel, DataFrame]:
    """Fit the forest on the training rows; return test predictions, model and scaler parameters.

    When ``model_dir`` is given the pipeline and scaler are saved there and the
    predictions come from the reloaded model, proving the saved copy works.
    """
    extra = features != FEATURES
    ds = classifier_dataset(clean, k, extra=extra)
    split = stratified_split(ds, seed=seed)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    checkpoint_dir(clean.sparkSession)
    params = standardize_features(train, features).checkpoint()
    fit_rows = apply_scaling(train, params, features).withColumn("label_index", F.col("label_index").cast("double"))
    model = fit_forest(fit_rows, features, seed)
    labels = F.broadcast(top_types(clean, k).select(F.col("primary_type").alias("predicted"), F.col("label_index").alias("_pi")))
    if model_dir is not None:
        model.write().overwrite().save(os.path.join(model_dir, "forest"))
        params.write.mode("overwrite").parquet(os.path.join(model_dir, "scaler"))
        labels.write.mode("overwrite").parquet(os.path.join(model_dir, "labels"))
        model = PipelineModel.load(os.path.join(model_dir, "forest"))
    scored = model.transform(apply_scaling(test, params, features))
    pred = scored.join(labels, F.col("prediction").cast("int") == F.col("_pi")).select(
        "id", F.col("primary_type").alias("actual"), "predicted"
    )
    return pred, model, params


def predict_types(rows: DataFrame, model_dir: str, features: list[str] = FEATURES) -> DataFrame:
    """Add ``predicted``, the crime type that a saved classifier gives each row, using the scaler and the labels saved with it."""
    spark = rows.sparkSession
    scaled = apply_scaling(rows, spark.read.parquet(os.path.join(model_dir, "scaler")), features)
    labels = F.broadcast(spark.read.parquet(os.path.join(model_dir, "labels")))  # a row per class
    scored = PipelineModel.load(os.path.join(model_dir, "forest")).transform(scaled)
    return scored.join(labels, F.col("prediction").cast("int") == F.col("_pi")).select(*rows.columns, "predicted")


def copy_classifier(spark, model_dir: str, out_path: str) -> None:
    """Export a saved classifier whole: forest, scaler and label encoding."""
    PipelineModel.load(os.path.join(model_dir, "forest")).write().overwrite().save(os.path.join(out_path, "forest"))
    for name in ("scaler", "labels"):
        spark.read.parquet(os.path.join(model_dir, name)).write.mode("overwrite").parquet(os.path.join(out_path, name))


def classification_report(pred: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted means."""
    actual = pred.groupBy(F.col("actual").alias("label")).agg(F.count(F.lit(1)).alias("support"))
    predicted = pred.groupBy(F.col("predicted").alias("label")).agg(F.count(F.lit(1)).alias("_pred"))
    correct = pred.where(F.col("actual") == F.col("predicted")).groupBy(F.col("actual").alias("label")).agg(F.count(F.lit(1)).alias("_ok"))
    per = actual.join(predicted, "label", "left").join(correct, "label", "left").fillna(0, ["_pred", "_ok"])
    p = F.when(F.col("_pred") > 0, F.col("_ok") / F.col("_pred")).otherwise(0.0)
    r = F.col("_ok") / F.col("support")
    per = per.select("label", p.alias("precision"), r.alias("recall"), "support", "_ok")
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0))
    tot = per.agg(
        F.sum("support").alias("_n"), F.sum("_ok").alias("_okall"), F.count(F.lit(1)).alias("_k"),
        F.avg("precision").alias("_mp"), F.avg("recall").alias("_mr"), F.avg("f1").alias("_mf"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"), F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"),
    )
    acc = F.col("_okall") / F.col("_n")
    summary = tot.select(F.inline(F.array(
        F.struct(F.lit(1).alias("_o"), F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"), F.col("_n").alias("support")),
        F.struct(F.lit(2).alias("_o"), F.lit("macro avg").alias("label"), F.col("_mp").alias("precision"), F.col("_mr").alias("recall"), F.col("_mf").alias("f1"), F.col("_n").alias("support")),
        F.struct(F.lit(3).alias("_o"), F.lit("weighted avg").alias("label"), (F.col("_wp") / F.col("_n")).alias("precision"), (F.col("_wr") / F.col("_n")).alias("recall"), (F.col("_wf") / F.col("_n")).alias("f1"), F.col("_n").alias("support")),
    )))
    classes = per.select(F.lit(0).alias("_o"), "label", "precision", "recall", "f1", "support")
    return classes.unionByName(summary).orderBy("_o", "label").select(
        "label", F.col("precision").cast("double"), F.col("recall").cast("double"), F.col("f1").cast("double"), F.col("support").cast("bigint")
    )


def confusion_matrix(pred: DataFrame, labels: DataFrame) -> DataFrame:
    """Test-row count for every (actual, predicted) pair of the labels, zeros included."""
    names = labels.agg(F.sort_array(F.collect_list("primary_type")).alias("_l"))
    grid = F.broadcast(names.select(F.explode("_l").alias("actual"), "_l").select("actual", F.explode("_l").alias("predicted")))
    counts = pred.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["actual", "predicted"], "left").select("actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")).orderBy("actual", "predicted")


def feature_importance(model: PipelineModel, features: list[str], spark) -> DataFrame:
    """Impurity importance of each feature (normalised to sum to 1), largest first."""
    imp = model.stages[-1].featureImportances.toArray().tolist()
    total = sum(imp) or 1.0
    rows = [(f, float(v / total)) for f, v in zip(features, imp)]
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(F.col("importance").desc(), "feature")
