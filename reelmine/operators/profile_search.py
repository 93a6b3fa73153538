"""Exact similarity search over hot-key profiles, without materializing the compared pairs.

Candidates are sorted lexicographically by profile and range-partitioned into *branches* that fit
in one task. Each query first searches the branch whose bounding box has the highest upper bound on
its score. Those results set a score threshold, and the query then searches only the other branches
that could beat it. Within a branch, a ``ProfileTree`` prunes in the same way.

Pruning is effective when there are few hot keys or the profiles are clustered. With dozens of
uncorrelated ratings the bounds are too loose, and the search degrades to tiled matrix products.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.kernels.batches import iter_chunks, to_matrix
from reelmine.kernels.profile_tree import ProfileTree, highest_scores
from reelmine.kernels.profiles import SimilarityMetric, Profiles
from reelmine.plans.joins import lookup_join
from reelmine.plans.ranking import top_n_per_group
from reelmine.plans.scratch import materialize, row_count
from reelmine.settings import TASK_ROWS, get_parallelism

NeighborArrays = tuple[np.ndarray, np.ndarray, np.ndarray]

_NEIGHBOR_SCHEMA = pa.schema(
    {"seeker": pa.int64(), "neighbor_id": pa.int64(), "similarity": pa.float64()}
)
# Caps the broadcast size (one bounding box per branch). Beyond it, branches grow larger instead.
_MAX_BRANCHES = 8_192
# Number of profile values a task may hold per row of its TASK_ROWS limit.
_VALUES_PER_TASK_ROW = 4
# Per-row overhead: even a narrow row uses about as much memory as this many values.
_MIN_WIDTH = 16
_MIN_SHARD_ROWS = 500
_ROUTING_ROWS = 1_000


def max_profiles_per_task(df: DataFrame, width: int) -> int:
    """Return the maximum number of rows of ``width`` values that a task may hold in memory."""
    return max(1, _VALUES_PER_TASK_ROW * TASK_ROWS.of(df) // max(width, _MIN_WIDTH))


class ProfileIndex:
    """Search index over candidate rows of ``neighbor_id, hot, norm``.

    Queries have ``seeker, hot, norm``, where ``seeker`` is the query id. Results have
    ``seeker, neighbor_id, similarity``. Scores are rounded, and zero scores are excluded.
    """

    def __init__(
        self, candidates: DataFrame, geometry: SimilarityMetric, n_keys: int
    ) -> None:
        candidates = materialize(
            candidates.selectExpr("neighbor_id", "hot", "norm", "0 AS branch")
        )
        self._geometry = geometry
        self._n_keys = n_keys
        self._boxes = None
        n_required = math.ceil(
            row_count(candidates) / max_profiles_per_task(candidates, n_keys)
        )
        if (n_branches := min(n_required, _MAX_BRANCHES)) > 1:
            partitioned = candidates.repartitionByRange(
                n_branches, "hot", "norm", "neighbor_id"
            )
            candidates = materialize(
                partitioned.withColumn("branch", F.spark_partition_id())
            )
            self._boxes = candidates.sparkSession.sparkContext.broadcast(
                _bounding_boxes(candidates, geometry)
            )
        self._offers = candidates

    def best(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` candidates for each query, breaking ties by the larger id."""

        def search_top_k(
            tree: ProfileTree, query_rows: pa.Table
        ) -> Iterable[NeighborArrays]:
            threshold_arrays = (
                query_rows[name].to_numpy() for name in ("bar_score", "bar_id")
            )
            return [tree.best(Profiles.of(query_rows), k, *threshold_arrays)]

        first_pass_queries = self._routed(
            _with_score_threshold(queries, "double('-inf')"), only_best=True
        )
        first_pass_matches = self._search(first_pass_queries, search_top_k, k)
        if self._boxes is None:
            return first_pass_matches
        first_pass_matches = materialize(first_pass_matches)
        thresholds = (
            first_pass_matches.groupBy("seeker")
            .agg(
                F.expr("min(struct(similarity, neighbor_id)) AS bar"),
                F.expr("count(*) AS n"),
            )
            .where(f"n = {k}")
        )
        second_pass_queries = first_pass_queries.join(
            thresholds, "seeker", "left"
        ).selectExpr(
            *queries.columns,
            "nvl(bar.similarity, bar_score) AS bar_score",
            "nvl(bar.neighbor_id, bar_id) AS bar_id",
            "branch",
        )
        second_pass_matches = self._search(
            self._routed(second_pass_queries), search_top_k, k
        )
        order = [F.desc("similarity"), F.desc("neighbor_id")]
        return top_n_per_group(
            first_pass_matches.union(second_pass_matches), ["seeker"], order, k
        ).drop("rank")

    def reaching(self, queries: DataFrame, min_score: float) -> DataFrame:
        """Return all candidates that score at least ``min_score`` for each query."""
        routed_queries = self._routed(
            _with_score_threshold(queries, f"{float(min_score)}D")
        )
        return self._search(
            routed_queries,
            lambda tree, rows: tree.reaching(Profiles.of(rows), min_score),
        )

    def _routed(self, queries: DataFrame, only_best: bool = False) -> DataFrame:
        """Replicate each query to every other ``branch`` that could beat its threshold.

        With ``only_best``, route it only to the branch with the highest upper bound.
        """
        if self._boxes is None:
            return materialize(queries.withColumn("branch", F.lit(0)))
        boxes, geometry = self._boxes, self._geometry

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            branch_ids, max_ids, lows, highs = boxes.value
            for rows in iter_chunks(batches, _ROUTING_ROWS):
                profiles, corners = Profiles.of(rows), zip(lows, highs)
                upper_bounds = np.column_stack(
                    [highest_scores(geometry, profiles, *box) for box in corners]
                )
                query_id, threshold_score, threshold_id, searched_branch = (
                    rows[name].to_numpy()[:, None]
                    for name in ("seeker", "bar_score", "bar_id", "branch")
                )
                mask = (upper_bounds > threshold_score) | (
                    upper_bounds == threshold_score
                ) & (max_ids > threshold_id)
                mask &= (upper_bounds > -np.inf) & (branch_ids != searched_branch)
                if only_best:
                    # Load-balance queries across branches that tie for the highest upper bound.
                    mask &= upper_bounds == upper_bounds.max(axis=1, keepdims=True)
                    tie_ranks = mask.cumsum(axis=1)
                    mask &= tie_ranks == 1 + query_id % np.maximum(tie_ranks[:, -1:], 1)
                row_indices, branch_indices = np.nonzero(mask)
                routed_rows = rows.drop_columns("branch").take(row_indices)
                yield from routed_rows.append_column(
                    "branch", [branch_ids[branch_indices]]
                ).to_batches()

        return queries.mapInArrow(route_queries, queries.schema.toNullable())

    def _search(
        self,
        queries: DataFrame,
        search_fn: Callable[[ProfileTree, pa.Table], Iterable[NeighborArrays]],
        k: int = 0,
    ) -> DataFrame:
        """Shard each branch's queries, replicate the branch to each shard and stream the results."""
        geometry = self._geometry
        n_tasks = get_parallelism(queries)
        shard_key = ["branch", "shard"]

        def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(list(batches))
            query_rows = rows.filter(rows["seeker"].is_valid())
            candidates = rows.filter(rows["seeker"].is_null()).sort_by("neighbor_id")
            if query_rows.num_rows and candidates.num_rows:
                tree = ProfileTree(
                    Profiles.of(candidates),
                    candidates["neighbor_id"].to_numpy(),
                    geometry,
                )
                for query_indices, *match_columns in search_fn(tree, query_rows):
                    query_ids = query_rows["seeker"].take(query_indices)
                    yield from pa.table(
                        [query_ids, *match_columns], schema=_NEIGHBOR_SCHEMA
                    ).to_batches()

        target_shard_rows = max(_MIN_SHARD_ROWS, row_count(queries) // (2 * n_tasks))
        shard_rows = min(
            target_shard_rows, max_profiles_per_task(queries, self._n_keys + k)
        )
        shard_counts = queries.groupBy("branch").agg(
            F.expr(f"ceil(count(*) / {shard_rows}) AS n")
        )
        hashed_shard = F.expr("pmod(xxhash64(seeker), n)")
        all_shards = F.expr("explode(sequence(0, n - 1))")
        sharded_queries = lookup_join(queries, shard_counts, "branch").withColumn(
            "shard", hashed_shard
        )
        replicated_candidates = lookup_join(
            self._offers, shard_counts, "branch"
        ).withColumn("shard", all_shards)
        return (
            sharded_queries.unionByName(replicated_candidates, allowMissingColumns=True)
            .repartition(n_tasks, *shard_key)
            .groupBy(*shard_key)
            .applyInArrow(
                search_shard, "seeker long, neighbor_id long, similarity double"
            )
        )


def _with_score_threshold(queries: DataFrame, score_sql: str) -> DataFrame:
    min_id = np.iinfo(np.int64).min
    return queries.selectExpr(
        "*", f"{score_sql} AS bar_score", f"{min_id}L AS bar_id", "-1 branch"
    )


def _bounding_boxes(
    candidates: DataFrame, geometry: SimilarityMetric
) -> tuple[np.ndarray, ...]:
    """Collect each branch's id, largest candidate id and lower and upper bounding box corners.

    At most ``_MAX_BRANCHES`` rows are collected to the driver.
    """

    def compute_box(rows: pa.Table) -> pa.Table:
        points = geometry.embed(Profiles.of(rows))
        max_id = rows["neighbor_id"].to_numpy().max()
        corners = {"low": [points.min(axis=0)], "high": [points.max(axis=0)]}
        return pa.table({"branch": rows["branch"][:1], "top_id": [max_id]} | corners)

    schema = "branch int, top_id long, low array<double>, high array<double>"
    boxes = (
        candidates.groupBy("branch")
        .applyInArrow(compute_box, schema)
        .toArrow()
        .sort_by("branch")
    )
    branch_ids, max_ids, lows, highs = boxes.columns
    return branch_ids.to_numpy(), max_ids.to_numpy(), to_matrix(lows), to_matrix(highs)
