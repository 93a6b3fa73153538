"""Jobs that predict ratings for a file of test pairs and report error metrics.

Both inputs are CSV, with or without headers. If a user-movie pair is rated more than once, its last
line is used. All test pairs are held out of training. The report contains the RMSE and a histogram
of absolute errors, computed over the test pairs that have an actual rating.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmine.jobs.common import FileOptions, Input, JobResult, JobRun, TextInput
from reelmine.operators.evaluation import error_summary
from reelmine.operators.factors import (
    FactorSettings,
    predict_with_factors,
    train_factors,
)
from reelmine.operators.neighbors import item_model
from reelmine.operators.predictors import (
    is_outlier,
    predict_item_based,
    predict_user_based,
)
from reelmine.operators.ratings import PAIR_KEY, Holdout, holdout_from_log
from reelmine.plans.concurrent import run_concurrently
from reelmine.plans.scratch import materialize, materialize_with_metrics
from reelmine.sources import formats
from reelmine.sources.reports import write_sorted_csv

# CSV headers for the prediction files.
HEADER = "UserId,MovieId,Pred_rating"
ITEM_BASED_HEADER = "User_Id,Movie_Id,Pred_Ratings"


def _read_holdout(run: JobRun, ratings: TextInput, tests: TextInput) -> Holdout:
    parsed_ratings, parsed_tests = run.read(
        Input("ratings", ratings, formats.RATINGS_CSV, read_once=True),
        Input("tests", tests, formats.PAIRS_CSV, read_once=True),
    )
    return holdout_from_log(parsed_ratings.rows, parsed_tests.rows, order="line_id")


def _write_predictions(
    scored: DataFrame, outputs: dict[str, DataFrame], header: str, options: FileOptions
) -> dict[str, object]:
    """Write each DataFrame in ``outputs`` to its path and return error metrics for ``scored``."""

    def write(path: str) -> None:
        output_df = outputs[path].select(*PAIR_KEY, "prediction")
        write_sorted_csv(output_df, path, PAIR_KEY, header, options.single_file)

    actions = [error_summary(scored).first, *(partial(write, path) for path in outputs)]
    return run_concurrently(scored.sparkSession, actions)[0].asDict()


def factor_predictions(
    spark: SparkSession,
    ratings: TextInput,
    tests: TextInput,
    output: str,
    settings: FactorSettings = FactorSettings(),
    options: FileOptions = FileOptions(),
) -> JobResult:
    """Predict ratings by matrix factorisation, using the user's mean for movies without factors."""
    run = JobRun(spark, options, output)
    holdout = _read_holdout(run, ratings, tests)
    model = train_factors(holdout.train, settings)
    scored = predict_with_factors(holdout.train, holdout.tests, model)
    scored = materialize(scored.select(*PAIR_KEY, "basis", "prediction", "actual"))
    return run.finish(
        scored, errors=_write_predictions(scored, {output: scored}, HEADER, options)
    )


def user_based_predictions(
    spark: SparkSession,
    ratings: TextInput,
    tests: TextInput,
    output: str,
    options: FileOptions = FileOptions(),
) -> JobResult:
    """Predict ratings by user-based collaborative filtering over correlated users."""
    run = JobRun(spark, options, output)
    holdout = _read_holdout(run, ratings, tests)
    scored = predict_user_based(holdout.train, holdout.tests)
    scored = materialize(scored.select(*PAIR_KEY, "prediction", "actual"))
    return run.finish(
        scored, errors=_write_predictions(scored, {output: scored}, HEADER, options)
    )


def item_based_predictions(
    spark: SparkSession,
    ratings: TextInput,
    tests: TextInput,
    output: str,
    measure: str = "pearson",
    n_neighbors: int = 3,
    options: FileOptions = FileOptions(),
) -> JobResult:
    """Predict ratings by item-based collaborative filtering over each movie's nearest neighbors.

    Predictions outside the rating scale are included in the output and the error metrics. They are
    also written to ``<output>.outliers`` and counted in the report.
    """
    outlier_path = f"{output.rstrip('/')}.outliers"
    run = JobRun(spark, options, output, outlier_path)
    holdout = _read_holdout(run, ratings, tests)
    model = item_model(holdout.train, measure, n_neighbors, wanted=holdout.tests)
    scored = predict_item_based(holdout.train, holdout.tests, model)
    scored, metrics = materialize_with_metrics(
        scored.select(
            *PAIR_KEY, "prediction", is_outlier().alias("is_outlier"), "actual"
        ),
        n_outliers="count_if(is_outlier)",
    )
    outputs = {output: scored, outlier_path: scored.where("is_outlier")}
    errors = _write_predictions(scored, outputs, ITEM_BASED_HEADER, options)
    return run.finish(scored, n_outliers=metrics.n_outliers, errors=errors)
