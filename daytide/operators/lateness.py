"""Train a model to predict which files land after the default window has closed for their date."""

from __future__ import annotations

import logging
import math
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytide.functions.paths import extract_tenant, extract_zone
from daytide.functions.times import utc_midnight
from daytide.plans.windows import DEFAULT_DAYS
from daytide.session import materialize, save_table, new_work_folder
from daytide.sources.catalog import Catalog, dated_uploads, first_uploads
from daytide.sources.storage import Folder, Scratch
from daytide.sources.zones import ASSETS

FIRST_SCORED_DAY = date(2024, 3, 1)

_FEATURES = ["zone", "tenant", "size_class", "is_empty"]
_HASH_BUCKETS = 2**14
_TYPICAL_SIZE_BITS = 12
_CELLS_PER_TASK = 1_000_000
_SCORE_DIGITS = 6
_DEFAULT_PROBABILITY = 0.5

log = logging.getLogger(__name__)


def label_files(uploads: DataFrame) -> DataFrame:
    """Return the ``is_late`` label and non-temporal features for the first upload of each dated path."""
    size_class = F.floor(F.log2(F.col("size_bytes"))) - _TYPICAL_SIZE_BITS
    return first_uploads(dated_uploads(uploads)).select(
        "path",
        "path_date",
        (
            F.col("landed_at") >= utc_midnight(F.date_add("path_date", DEFAULT_DAYS))
        ).alias("is_late"),
        extract_zone("path").alias("zone"),
        F.when(extract_zone("path") != ASSETS.name, extract_tenant("path")).alias(
            "tenant"
        ),
        F.coalesce(size_class, F.lit(0)).cast("double").alias("size_class"),
        (F.col("size_bytes") <= 0).alias("is_empty"),
    )


def train_lateness_model(files: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression with a standard normal prior on its weights, or return ``None`` for empty input.

    Files with identical features and label are first aggregated into one weighted sample, so each iteration
    scans a few thousand samples instead of every file. Sorting the samples makes the fit deterministic.
    """
    samples = files.groupBy(
        *_FEATURES, F.col("is_late").cast("double").alias("label")
    ).agg(F.count("*").alias("weight"))
    samples = materialize(samples)
    n_samples, n_files = samples.agg(F.count("*"), F.sum("weight")).first()
    if not n_samples:
        return None
    n_partitions = math.ceil(n_samples / _CELLS_PER_TASK)
    sorted_samples = samples.repartition(n_partitions, *_FEATURES).sortWithinPartitions(
        *_FEATURES, "label"
    )
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_HASH_BUCKETS
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / n_files,
        standardization=False,
        family="binomial",
        tol=1e-5,
    )
    # Save and reload: a fitted model references its session, which is not serializable once it has observed metrics.
    with Scratch(files.sparkSession) as scratch:
        regression.fit(hasher.transform(sorted_samples)).save(scratch.uri)
        return PipelineModel([hasher, LogisticRegressionModel.load(scratch.uri)])


def score_lateness(model: PipelineModel | None, files: DataFrame) -> DataFrame:
    """Add ``score``, the probability that a file is late."""
    if model is None:
        return files.withColumn("score", F.lit(_DEFAULT_PROBABILITY))
    score = F.round(vector_to_array("probability")[1], _SCORE_DIGITS)
    return model.transform(files).select(*files.columns, score.alias("score"))


def with_baseline(training: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``baseline``, the tenant's late rate in the training set, falling back to the overall rate."""
    late_rate = F.avg(F.col("is_late").cast("double"))
    overall_rate = F.coalesce(
        training.agg(late_rate).scalar(), F.lit(_DEFAULT_PROBABILITY)
    )
    tenant_rates = training.groupBy("tenant").agg(late_rate.alias("baseline"))
    baseline = F.round(F.coalesce("baseline", overall_rate), _SCORE_DIGITS)
    return files.join(tenant_rates, "tenant", "left").withColumn("baseline", baseline)


def compute_roc_auc(scored: DataFrame, *score_cols: str) -> dict[str, float | None]:
    """Compute the exact ROC AUC of each score column, or ``None`` if either class is missing.

    Scores are rounded, so the running sum is over a bounded number of distinct values.
    """
    counts = (
        scored.unpivot("is_late", list(score_cols), "model", "value")
        .groupBy("model", "value")
        .agg(
            F.count_if("is_late").alias("late"),
            F.count_if(~F.col("is_late")).alias("prompt"),
        )
    )
    negatives_below = (
        F.sum("prompt").over(Window.partitionBy("model").orderBy("value"))
        - F.col("prompt") / 2
    )
    concordant_pairs = counts.withColumn(
        "wins", F.col("late") * negatives_below
    ).groupBy("model")
    auc_by_model = concordant_pairs.agg(
        F.try_divide(F.sum("wins"), F.sum("late").cast("double") * F.sum("prompt"))
    )
    return dict.fromkeys(score_cols) | dict(auc_by_model.collect())


def late_file_model(
    spark: SparkSession,
    folder: str,
    first_scored_day: date = FIRST_SCORED_DAY,
    output: str | None = None,
) -> DataFrame:
    """Train on earlier days and score the rest. Save the model, scores and metrics under ``output``."""
    output = output or new_work_folder(spark, "late-file-model")
    files = materialize(label_files(Catalog(spark, folder)["uploads"]))
    is_training = F.col("path_date") < first_scored_day
    model = train_lateness_model(files.filter(is_training))
    if model is not None:
        model.save(f"{output}/model")
    scored = with_baseline(
        files.filter(is_training), score_lateness(model, files.filter(~is_training))
    )
    scored = save_table(
        scored.select("path", "is_late", "score", "baseline"), f"{output}/scores"
    )
    metrics = compute_roc_auc(scored, "score", "baseline")
    Folder(spark, output).publish("quality", metrics)
    log.info("Area under the ROC curve: %(score)s; baseline %(baseline)s.", metrics)
    return scored.drop("baseline")
