"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.kernels.batches import iter_chunks
from reelmine.kernels.forests import find_component_roots
from reelmine.operators.ratings import PAIR_KEY
from reelmine.plans.joins import lookup_join
from reelmine.plans.scratch import materialize, row_count
from reelmine.settings import TASK_ROWS, get_parallelism


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every ``src, dst`` edge and its reverse in a single scan."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def connected_components(
    edges: DataFrame, vertices: DataFrame | None = None
) -> DataFrame:
    """Return ``vertex, component_id``, the id being the smallest vertex reachable via ``src, dst``.

    If ``vertices`` is given, the result has its rows, and each isolated ``vertex`` forms its own
    component.

    Edges are range-partitioned, which co-locates a vertex's edges but splits those of a hub across
    partitions. Each task contracts its edges to local roots. Roots assigned to the same vertex are
    linked, and the resulting much smaller graph is contracted recursively until it fits one task.
    """
    components = _contract_components(materialize(edges)).toDF("vertex", "component_id")
    if vertices is None:
        return components
    return vertices.join(components, "vertex", "left").withColumn(
        "component_id", F.expr("coalesce(component_id, vertex)")
    )


def _contract_components(edges: DataFrame) -> DataFrame:
    if row_count(edges) <= TASK_ROWS.of(edges):
        return _partition_local_roots(edges.select("src", "dst").coalesce(1))

    partitioned = symmetrize_edges(edges).repartitionByRange(
        get_parallelism(edges), "src", "dst"
    )
    local_roots = materialize(
        _partition_local_roots(partitioned.sortWithinPartitions("src"))
    )
    if row_count(local_roots) <= TASK_ROWS.of(edges):
        return _partition_local_roots(local_roots.toDF("src", "dst").coalesce(1))

    min_roots = materialize(
        local_roots.groupBy("vertex").agg(F.expr("min(root) AS lowest"))
    )
    root_edges = materialize(
        lookup_join(local_roots, min_roots, "vertex")
        .where("root != lowest")
        .selectExpr("root AS src", "lowest AS dst")
        .distinct()
    )
    return lookup_join(
        min_roots,
        _contract_components(root_edges).toDF("lowest", "root"),
        "lowest",
        "left",
    ).selectExpr("vertex", "coalesce(root, lowest) AS root")


def _partition_local_roots(edges: DataFrame) -> DataFrame:
    task_rows = TASK_ROWS.of(edges)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, task_rows):
            yield from find_component_roots(chunk).to_batches()

    return edges.mapInArrow(contract_partition, "vertex long, root long")


def with_component_sizes(members: DataFrame) -> DataFrame:
    """Add ``component_size``, the number of rows with the same ``component_id``."""
    members = materialize(members)
    sizes = members.groupBy("component_id").agg(F.expr("count(*) AS component_size"))
    return lookup_join(members, sizes, "component_id")


def bipartite_components(pairs: DataFrame) -> DataFrame:
    """Find the connected components of the bipartite user-movie graph.

    Returns ``entity`` ('user' or 'movie'), ``entity_id``, ``component_id`` (the smallest user id)
    and ``component_size``. Each movie is represented by its smallest user id, which avoids
    collisions between user and movie ids and reduces the graph to users only.
    """
    pairs = materialize(pairs.select(*PAIR_KEY))
    movies = materialize(
        pairs.groupBy("movie_id").agg(F.expr("min(user_id) AS vertex"))
    )
    edges = lookup_join(pairs, movies, "movie_id").selectExpr(
        "user_id AS src", "vertex AS dst"
    )
    users = materialize(connected_components(edges))
    movie_rows = lookup_join(movies, users, "vertex").selectExpr(
        "'movie'", "movie_id", "component_id"
    )
    user_rows = users.selectExpr(
        "'user' AS entity", "vertex AS entity_id", "component_id"
    )
    return with_component_sizes(user_rows.union(movie_rows))
