"""Validation and early stopping for factor model training.

The objective decreases with every iteration, but the holdout error may not. The ratings are
partitioned once for the whole run, and validation does not affect training. Training errors are
summed within the solver's blocks, where ratings and factors are already co-located.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.arrays import dot_product
from reelmine.operators.evaluation import rmse
from reelmine.operators.factors import FactorModel, predict_with_factors
from reelmine.operators.least_squares import BlockSolver, FactorSettings
from reelmine.operators.ratings import Holdout, user_means
from reelmine.plans.concurrent import run_concurrently
from reelmine.plans.joins import lookup_join, bloom_prefilter
from reelmine.plans.scratch import materialize, releasing_shuffles, row_count
from reelmine.settings import require_positive

_LEARNING_CURVE_SCHEMA = """iterations int, objective double, training_rmse double, n_pairs long, rmse double,
    is_best boolean"""
# Round RMSE before comparing so that floating-point summation order cannot affect model selection.
_RMSE_DECIMALS = 9


class ValidationResult(NamedTuple):
    """Model metrics after a number of iterations. An RMSE is ``None`` if it covers no ratings."""

    iterations: int
    #: The training loss: the sum of squared errors plus the regularisation penalty on all factors.
    objective: float
    training_rmse: float | None
    #: The number of holdout ratings scored by ``predict_with_factors``, and the RMSE over them.
    n_pairs: int
    rmse: float | None


@dataclass(frozen=True)
class ValidatedModel:
    """The model snapshot with the ``best`` result in the validation history (``checkups``)."""

    model: FactorModel
    best: ValidationResult
    checkups: list[ValidationResult]

    def curve(self) -> DataFrame:
        """Return the learning curve: one row per validation result, with an ``is_best`` flag."""
        rows = [(*result, result is self.best) for result in self.checkups]
        return self.model.table.sparkSession.createDataFrame(
            rows, _LEARNING_CURVE_SCHEMA
        )


def train_with_early_stopping(
    holdout: Holdout,
    settings: FactorSettings = FactorSettings(),
    every: int = 5,
    patience: int | None = None,
) -> ValidatedModel:
    """Train a model, validating at intervals of ``every`` iterations and after the last one.

    The model with the lowest holdout RMSE is selected, with ties going to the earliest. Training
    stops early after ``patience`` consecutive validations without improvement. If there are no
    holdout ratings, the final model is selected.
    """
    require_positive(every=every)
    if patience is not None:
        require_positive(patience=patience)
    history: list[ValidationResult] = []
    spark = holdout.train.sparkSession
    with releasing_shuffles(spark), BlockSolver(holdout.train, [settings]) as solver:
        means = materialize(user_means(holdout.train))
        for iterations, table in solver.fit_in_steps(every):
            model = FactorModel(table, settings.rank)
            history.append(
                _evaluate_model(
                    model, holdout, means, iterations, settings.regularisation
                )
            )
            best = _select_best_result(history)
            if best is history[-1]:
                best_model = FactorModel(table.drop("squared_error"), settings.rank)
            elif len(history) - 1 - history.index(best) == patience:
                break
    return ValidatedModel(best_model, best, history)


def _select_best_result(history: list[ValidationResult]) -> ValidationResult:
    scored = [result for result in history if result.n_pairs]
    return min(
        scored,
        key=lambda result: round(result.rmse, _RMSE_DECIMALS),
        default=history[-1],
    )


def _evaluate_model(
    model: FactorModel,
    holdout: Holdout,
    means: DataFrame,
    iterations: int,
    regularisation: float,
) -> ValidationResult:
    weighted_norm = F.col("n_ratings") * dot_product("factors", "factors", model.rank)
    is_hot_user = F.expr("entity = 'user' AND squared_error IS NULL")
    metric_dfs = (
        model.table.agg(
            F.sum(weighted_norm),
            F.expr("nvl(sum(squared_error), 0)"),
            F.count_if(is_hot_user),
        ),
        rmse(predict_with_factors(holdout.train, holdout.truth, model, means)),
    )
    totals, holdout_metrics = run_concurrently(
        model.table.sparkSession, [df.first for df in metric_dfs]
    )
    l2_penalty, squared_error, n_hot_users = totals
    if n_hot_users:
        hot_users = model.table.where(is_hot_user).selectExpr("entity_id AS user_id")
        hot_ratings = lookup_join(
            bloom_prefilter(holdout.train, hot_users, "user_id"),
            hot_users,
            "user_id",
            "left_semi",
        )
        hot_metrics = rmse(
            model.score(hot_ratings.withColumnRenamed("rating", "actual"))
        ).first()
        squared_error += hot_metrics.n_pairs * hot_metrics.rmse**2
    if not (n_ratings := row_count(holdout.train)):
        return ValidationResult(iterations, 0.0, None, *holdout_metrics)
    objective = squared_error + regularisation * l2_penalty
    return ValidationResult(
        iterations, objective, math.sqrt(squared_error / n_ratings), *holdout_metrics
    )
