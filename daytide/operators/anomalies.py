"""Compute per-tenant baselines of file features and rank new files by anomaly score."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytide.functions import records
from daytide.functions.times import seconds_between
from daytide.plans.windows import DEFAULT_DAYS
from daytide.session import as_schema, materialize
from daytide.sources.catalog import REPORT_DAY, Catalog
from daytide.sources.zones import AUDIT

MIN_HISTORY_FILES = 20
"""Tenants with fewer historical files fall back to the global baseline."""

# Lower bound on each feature's standard deviation, so that zero variance for a tenant does not
# turn a tiny change into an infinite score. The first three are on a natural log scale.
_MIN_SPREAD = {"size": 0.25, "delay": 0.5, "rows": 0.25, "bad_lines": 0.05}
# The 10th and 90th percentiles of a normal distribution are this many standard deviations apart.
_DECILE_RANGE = 2.563
# Pseudocount of valid lines that smooths the malformed rate, since one bad line in two is weak evidence.
_PRIOR_VALID_LINES = 10
_SCORE_DIGITS = 3


def describe_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``delay_s``, ``n_rows`` (non-blank lines) and ``bad_share`` (the fraction that are not JSON objects)."""
    line = F.col("line")
    is_malformed = records.parse_json_object(line, as_schema("id long")).isNull()
    line_stats = (
        lines.filter(~records.is_blank(line))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(is_malformed.cast("double")).alias("bad_share"),
        )
    )
    file_stats = files.join(line_stats, "file_id", "left").fillna(
        0, ["n_rows", "bad_share"]
    )
    delay = seconds_between("modified_at", "landed_at").alias("delay_s")
    return file_stats.select(
        "path", "tenant", "path_date", "size_bytes", delay, "n_rows", "bad_share"
    )


def _feature_columns() -> dict[str, Column]:
    def signed_log(name: str) -> Column:
        return F.signum(name) * F.log1p(F.abs(name))

    return {
        "size": signed_log("size_bytes"),
        "delay": signed_log("delay_s"),
        "rows": signed_log("n_rows"),
        "bad_lines": F.col("bad_share")
        * F.col("n_rows")
        / (F.col("n_rows") + _PRIOR_VALID_LINES),
    }


def compute_baselines(history: DataFrame) -> DataFrame:
    """Compute each feature's p10, median and p90 per ``tenant``, plus a global baseline with a null tenant.

    Percentiles are used because the history also contains outliers, which would skew a mean.
    """
    deciles = [
        F.percentile_approx(value, [0.1, 0.5, 0.9]).alias(name)
        for name, value in _feature_columns().items()
    ]
    baselines = history.rollup("tenant").agg(
        F.count("*").alias("n_files"), F.struct(*deciles).alias("norm")
    )
    return baselines.filter(
        F.col("tenant").isNull() | (F.col("n_files") >= MIN_HISTORY_FILES)
    ).drop("n_files")


def rank_by_anomaly_score(files: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add ``score``, ``reason`` (the top contributing feature) and ``rank`` (1 is the most anomalous).

    The score is the Euclidean norm of the features' robust z-scores. Ranks are computed over
    the distinct rounded scores to avoid sorting all files in a single task.
    """
    global_baseline = baselines.filter(F.col("tenant").isNull()).select("norm").scalar()
    joined = files.join(baselines, "tenant", "left").withColumn(
        "norm", F.coalesce("norm", global_baseline)
    )
    z_scores = {}
    for name, value in _feature_columns().items():
        p10, median, p90 = (F.col("norm")[name][index] for index in range(3))
        z_score = F.abs(value - median) / F.greatest(
            (p90 - p10) / _DECILE_RANGE, F.lit(_MIN_SPREAD[name])
        )
        z_scores[name] = F.coalesce(z_score, F.lit(0.0))
    score = F.round(
        F.sqrt(sum(z_score**2 for z_score in z_scores.values())), _SCORE_DIGITS
    )
    top_feature = F.greatest(
        *[
            F.struct(z.alias("by"), F.lit(name).alias("trait"))
            for name, z in z_scores.items()
        ]
    )
    reason = F.when(score > 0, top_feature["trait"])
    scored = materialize(
        joined.select(*files.columns, score.alias("score"), reason.alias("reason"))
    )

    score_counts = scored.groupBy("score").agg(F.count("*").alias("n"))
    rank = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n") + 1
    return scored.join(
        score_counts.select("score", rank.alias("rank")), "score"
    ).select(*scored.columns, "rank")


def unusual_files(
    spark: SparkSession, folder: str, days: int = DEFAULT_DAYS, end: date = REPORT_DAY
) -> DataFrame:
    """Rank the audit files in a date window by anomaly score, using all earlier days as the baseline."""
    catalog = Catalog(spark, folder)
    start = end - timedelta(days=days - 1)
    files = materialize(describe_files(catalog.dated(AUDIT), catalog[AUDIT.table]))
    baselines = materialize(compute_baselines(files.filter(F.col("path_date") < start)))
    return rank_by_anomaly_score(
        files.filter(F.col("path_date").between(start, end)), baselines
    )
