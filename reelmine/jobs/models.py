"""Jobs that train and save factor models, or read a saved model or community split history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmine.jobs.common import JobResult
from reelmine.operators.communities import communities_from_history
from reelmine.operators.factor_validation import train_with_early_stopping
from reelmine.operators.factors import (
    FactorModel,
    FactorSettings,
    continue_training,
    fold_in_users,
    train_factors,
)
from reelmine.operators.ratings import current_ratings, distinct_pairs, holdout_from_log
from reelmine.operators.sweep import SPLIT_HISTORY_SCHEMA
from reelmine.plans.scratch import row_count, write_and_reload
from reelmine.sources import files
from reelmine.sources.tables import SCHEMAS


def _read_ratings(spark: SparkSession, path: str) -> DataFrame:
    return current_ratings(spark.read.schema(SCHEMAS["ratings"]).parquet(path))


def _build_job_result(table: DataFrame, output: str, **metrics: object) -> JobResult:
    return JobResult(
        table, {"outputs": [output], "n_rows": row_count(table), **metrics}
    )


def train_model(
    spark: SparkSession,
    ratings: str,
    output: str,
    settings: FactorSettings = FactorSettings(),
) -> JobResult:
    """Train a factor model on a Parquet rating log and save it."""
    files.require_absent(spark, output)
    model = train_factors(_read_ratings(spark, ratings), settings)
    return _build_job_result(model.save(output).table, output)


def train_best_model(
    spark: SparkSession,
    ratings: str,
    pairs: str,
    output: str,
    settings: FactorSettings = FactorSettings(),
    every: int = 5,
    patience: int = 2,
) -> JobResult:
    """Train a factor model with early stopping and save the best checkpoint.

    The Parquet ``pairs`` are held out for validation, and training stops once the validation error
    stops improving. The report lists every evaluation under ``checkups``.
    """
    files.require_absent(spark, output)
    rating_log = spark.read.schema(SCHEMAS["ratings"]).parquet(ratings)
    validation_pairs = spark.read.schema(SCHEMAS["test_pairs"]).parquet(pairs)
    result = train_with_early_stopping(
        holdout_from_log(rating_log, validation_pairs), settings, every, patience
    )
    return _build_job_result(
        result.model.save(output).table,
        output,
        best_iterations=result.best.iterations,
        checkups=[evaluation._asdict() for evaluation in result.checkups],
    )


def fold_in(
    spark: SparkSession,
    model: str,
    ratings: str,
    output: str,
    regularisation: float = 0.01,
) -> JobResult:
    """Fit the users of a Parquet rating log to a saved model's movie factors; save a new model."""
    files.require_absent(spark, output)
    base_model = FactorModel.load(spark, model)
    updated_model = fold_in_users(
        base_model, _read_ratings(spark, ratings), regularisation
    )
    return _build_job_result(updated_model.save(output).table, output)


def refresh_model(
    spark: SparkSession,
    model: str,
    ratings: str,
    output: str,
    iterations: int = 5,
    regularisation: float = 0.01,
) -> JobResult:
    """Resume training a saved factor model on a Parquet rating log and save it as a new model."""
    files.require_absent(spark, output)
    base_model = FactorModel.load(spark, model)
    updated_model = continue_training(
        base_model, _read_ratings(spark, ratings), iterations, regularisation
    )
    return _build_job_result(updated_model.save(output).table, output)


def score_pairs(spark: SparkSession, model: str, pairs: str, output: str) -> JobResult:
    """Score a Parquet table of user-movie pairs with a saved factor model, without retraining.

    Each prediction is the unclamped dot product, or null if the user or movie is not in the model.
    """
    files.require_absent(spark, output)
    pairs_df = distinct_pairs(spark.read.schema(SCHEMAS["test_pairs"]).parquet(pairs))
    return _build_job_result(
        write_and_reload(FactorModel.load(spark, model).score(pairs_df), output), output
    )


def communities_at(
    spark: SparkSession, history: str, threshold: float, output: str
) -> JobResult:
    """Write each user's community at a betweenness threshold, using only a saved split history."""
    files.require_absent(spark, output)
    membership = communities_from_history(
        spark.read.schema(SPLIT_HISTORY_SCHEMA).parquet(history), threshold
    )
    return _build_job_result(
        write_and_reload(membership.withColumnRenamed("vertex", "user_id"), output),
        output,
    )
