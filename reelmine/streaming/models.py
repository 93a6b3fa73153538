"""Refresh a stored item-based model and serve predictions for a stream of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmine.operators.neighbors import (
    LINK,
    item_model,
    model_changes,
    movies_affected,
)
from reelmine.operators.predictors import predict_item_based
from reelmine.operators.ratings import PAIR_KEY, distinct_pairs, user_means
from reelmine.operators.similarity import PEARSON, SimilarityMeasure, resolve_measure
from reelmine.plans.scratch import materialize, write_and_reload
from reelmine.sources import files
from reelmine.sources.batch_table import BatchTable
from reelmine.sources.tables import SCHEMAS
from reelmine.streaming.base import StreamJob

_MODEL_SCHEMA = "movie_id long, neighbor_rank int, neighbor_id long, similarity double, weight double"
_RATINGS_SCHEMA = "user_id long, movie_id long, rating double"
_MEANS_SCHEMA = "user_id long, mean_rating double"


class StoredItemModel:
    """An ``item_model`` stored at ``path``. Each update writes only the changed neighbor links."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        measure: SimilarityMeasure | str = PEARSON,
        count: int = 3,
    ) -> None:
        self.measure = resolve_measure(measure)
        self.count = count
        self._links = BatchTable(spark, path, _MODEL_SCHEMA, LINK)

    def read(self) -> DataFrame:
        """Return the current model, excluding tombstones (null-valued rows for deleted links)."""
        return self._links.read().where("similarity IS NOT NULL")

    def refresh(
        self, ratings: DataFrame, old_ratings: DataFrame | None = None
    ) -> DataFrame:
        """Update the stored model to reflect ``ratings`` and return its ``model_changes``.

        Pass the ratings the stored model was built from as ``old_ratings`` to recompute neighbors
        for affected movies only. Measures that use whole profiles always need a full recompute.
        """
        ratings = materialize(ratings)
        old_model = self.read()
        old_links, affected_movies = old_model, None
        if old_ratings is not None and not self.measure.uses_profiles:
            affected_movies = materialize(movies_affected(old_ratings, ratings))
            old_links = old_model.join(affected_movies, "movie_id", "left_semi")
        new_links = item_model(ratings, self.measure, self.count, affected_movies)
        values_sql = "struct(neighbor_rank, similarity, weight)"
        changed_links = new_links.join(
            old_links.selectExpr(*LINK, f"{values_sql} AS old"), LINK, "full"
        ).where(f"NOT old <=> {values_sql}")
        self._links.commit(self._links.next_batch(), changed_links.drop("old"))
        return model_changes(old_model, self.read())


class PredictionService(StreamJob):
    """Computes an item-based ``prediction`` once per requested ``user_id, movie_id`` pair."""

    input_schema = SCHEMAS["test_pairs"]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "user_id long, movie_id long, prediction double"
        self.answers = self.table("answers", schema, sorted_by="user_id")
        self._versions = f"{folder}/versions"

    def build(
        self,
        ratings: DataFrame,
        measure: SimilarityMeasure | str = PEARSON,
        count: int = 3,
    ) -> None:
        """Write a new version of the ratings, user means and model for subsequent batches to use.

        A version is visible only once its model is complete, so an interrupted build can be retried.
        """
        version_id = len(files.list_names(self.spark, self._versions))
        version_path = f"{self._versions}/{version_id:06d}"
        ratings = write_and_reload(ratings, f"{version_path}/ratings")
        write_and_reload(user_means(ratings), f"{version_path}/means")
        write_and_reload(item_model(ratings, measure, count), f"{version_path}/model")

    def is_built(self) -> bool:
        """Return whether a complete model version is available."""
        return self._latest_version() is not None

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not (version_path := self._latest_version()):
            raise RuntimeError("build the model before the first request")
        ratings, model, means = (
            self.spark.read.schema(schema).parquet(f"{version_path}/{name}")
            for name, schema in (
                ("ratings", _RATINGS_SCHEMA),
                ("model", _MODEL_SCHEMA),
                ("means", _MEANS_SCHEMA),
            )
        )
        requests = materialize(distinct_pairs(batch_df))
        existing_predictions = self.answers.read(before=batch_id, keys=requests)
        new_requests = materialize(
            requests.join(existing_predictions, PAIR_KEY, "left_anti")
        )
        self.answers.commit(
            batch_id, predict_item_based(ratings, new_requests, model, means)
        )

    def result(self) -> DataFrame:
        return self.answers.read()

    def _latest_version(self) -> str | None:
        for name in reversed(files.list_names(self.spark, self._versions)):
            if files.exists(self.spark, f"{self._versions}/{name}/model/_SUCCESS"):
                return f"{self._versions}/{name}"
        return None
