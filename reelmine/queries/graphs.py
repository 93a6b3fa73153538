"""Graph and community queries on the co-rating graph, which links users with movies in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.functions.arrays import format_id_list
from reelmine.jobs import graphs as graph_jobs
from reelmine.jobs.tracking import track_communities, detect_user_communities
from reelmine.operators import communities, paths
from reelmine.operators.bridges import bridge_edges
from reelmine.operators.components import (
    connected_components,
    bipartite_components,
    with_component_sizes,
)
from reelmine.operators.graph import (
    MIN_COMMON_MOVIES,
    Graph,
    adjacency_lists,
    corating_edges,
    with_neighbor_positions,
)
from reelmine.operators.summaries import genre_profiles
from reelmine.operators.sweep import split_history
from reelmine.operators.tracking import CommunityStore
from reelmine.plans.scratch import materialize, write_and_reload
from reelmine.queries.inputs import (
    CSV_PAIRS_CTE,
    PAIRS_CTE,
    resolve_output_path,
    read_pairs,
)
from reelmine.sources.tables import read_file_lines, read_table, table_path

_ARCS_CTE = """arcs AS MATERIALIZED (
    SELECT x.user_id AS src, y.user_id AS dst, count(*) AS n_common
    FROM pairs x JOIN pairs y ON x.movie_id = y.movie_id AND x.user_id != y.user_id
    GROUP BY ALL HAVING count(*) >= 3)"""

_GRAPH = f"WITH RECURSIVE {PAIRS_CTE}, {_ARCS_CTE}"

_COMPONENTS_CTES = """reach AS (
    SELECT src AS origin, src AS vertex FROM arcs
    UNION SELECT origin, dst FROM reach JOIN arcs ON src = vertex WHERE origin < dst),
components AS (SELECT vertex AS user_id, min(origin) AS component_id FROM reach GROUP BY ALL)"""


def _search_ctes(roots_sql: str, claim: str = "n_paths") -> str:
    """Build the ``reached``, ``links`` and ``credits`` CTEs for a BFS from each given ``root``."""
    return f"""reached(root, vertex, depth, n_paths) USING KEY (root, vertex) AS (
        SELECT DISTINCT root, root, 0, 1::DOUBLE FROM ({roots_sql})
        UNION ALL
        SELECT r.root, dst, r.depth + 1, sum(r.n_paths) FROM reached r JOIN arcs ON src = r.vertex
        ANTI JOIN recurring.reached seen ON seen.root = r.root AND seen.vertex = dst GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT root, parent, child, {claim} / sum({claim}) OVER (PARTITION BY root, child) AS share
        FROM (
            SELECT p.root, src AS parent, dst AS child, p.n_paths
            FROM reached p JOIN arcs ON src = p.vertex
            JOIN reached c ON c.root = p.root AND c.vertex = dst AND c.depth = p.depth + 1)),
    flows AS (
        SELECT root, vertex AS child, 1::DOUBLE AS amount FROM reached
        UNION ALL
        SELECT root, parent, sum(amount * share) FROM flows JOIN links USING (root, child)
        GROUP BY ALL),
    credits AS (
        SELECT root, parent, child, sum(amount * share) AS credit
        FROM flows JOIN links USING (root, child) GROUP BY ALL)"""


_FROM_COMPONENT_ROOTS = f"""{_GRAPH}, {_COMPONENTS_CTES},
    {_search_ctes("SELECT component_id AS root FROM components")}"""


def _read_graph(spark: SparkSession, sf_dir: str) -> Graph:
    return Graph.from_edges(corating_graph(spark, sf_dir))


def _read_scored_graph(spark: SparkSession, sf_dir: str) -> tuple[Graph, DataFrame]:
    graph = _read_graph(spark, sf_dir)
    return graph, communities.with_levels(paths.edge_betweenness(graph))


def _rename_vertex_to_user_id(vertices: DataFrame) -> DataFrame:
    return vertices.withColumnRenamed("vertex", "user_id")


def corating_graph(
    spark: SparkSession, sf_dir: str, min_common: int = MIN_COMMON_MOVIES
) -> DataFrame:
    """Return the edges between users who rated at least ``min_common`` of the same movies."""
    return corating_edges(read_pairs(spark, sf_dir), min_common)


CORATING_GRAPH_SQL = f"{_GRAPH} SELECT * FROM arcs WHERE src < dst"


def corating_adjacency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the degree and adjacency list of each user in the graph."""
    return _rename_vertex_to_user_id(
        adjacency_lists(corating_graph(spark, sf_dir))
    ).select("user_id", "degree", format_id_list("neighbors").alias("neighbor_ids"))


CORATING_ADJACENCY_SQL = f"""{_GRAPH}
SELECT src AS user_id, count(*) AS degree, string_agg(dst, ',' ORDER BY dst) AS neighbor_ids
FROM arcs GROUP BY ALL"""


def corating_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the adjacency lists as one row per neighbour, which scales to any degree."""
    neighbors = _rename_vertex_to_user_id(
        with_neighbor_positions(corating_graph(spark, sf_dir))
    )
    return neighbors.withColumnRenamed("neighbor", "neighbor_id")


CORATING_NEIGHBORS_SQL = f"""{_GRAPH}
SELECT src AS user_id, dst AS neighbor_id,
    row_number() OVER (PARTITION BY src ORDER BY dst) AS neighbor_no,
    count(*) OVER (PARTITION BY src) AS degree
FROM arcs"""


def corating_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected component of each user with a rating; isolated users are singletons."""
    pairs = materialize(read_pairs(spark, sf_dir))
    users = pairs.selectExpr("user_id AS vertex").distinct()
    return _rename_vertex_to_user_id(
        with_component_sizes(connected_components(corating_edges(pairs), users))
    )


CORATING_COMPONENTS_SQL = f"""{_GRAPH}, {_COMPONENTS_CTES},
members AS (
    SELECT DISTINCT user_id, coalesce(component_id, user_id) AS component_id
    FROM pairs LEFT JOIN components USING (user_id))
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM members"""


def rating_graph_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components of the bipartite user-movie rating graph."""
    return bipartite_components(read_pairs(spark, sf_dir))


RATING_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE {PAIRS_CTE},
arcs AS (
    SELECT 'user' AS entity, user_id AS entity_id, 'movie' AS other, movie_id AS other_id FROM pairs
    UNION ALL SELECT 'movie', movie_id, 'user', user_id FROM pairs),
lowest(entity, entity_id, component_id) USING KEY (entity, entity_id) AS (
    SELECT DISTINCT 'user', user_id, user_id FROM pairs
    UNION ALL
    SELECT other, other_id, min(lowest.component_id) FROM lowest JOIN arcs USING (entity, entity_id)
    LEFT JOIN recurring.lowest known ON known.entity = other AND known.entity_id = other_id
    WHERE known.component_id IS NULL OR lowest.component_id < known.component_id GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM lowest"""


def shortest_path_dag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's BFS depth, shortest-path count and parents.

    The search is rooted at the lowest user ID in each component.
    """
    return paths.shortest_path_dag(_read_graph(spark, sf_dir)).select(
        F.col("vertex").alias("user_id"),
        F.col("root").alias("root_id"),
        "depth",
        "n_paths",
        format_id_list("parents").alias("parent_ids"),
    )


SHORTEST_PATH_DAG_SQL = f"""{_FROM_COMPONENT_ROOTS}
SELECT vertex AS user_id, reached.root AS root_id, depth, n_paths,
    coalesce(string_agg(parent, ',' ORDER BY parent), '') AS parent_ids
FROM reached LEFT JOIN links ON child = vertex GROUP BY ALL"""


def shortest_path_parents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the shortest-path DAG as one row per parent, with the path count via that parent."""
    return paths.shortest_path_links(_read_graph(spark, sf_dir)).selectExpr(
        "vertex AS user_id",
        "parent AS parent_id",
        "root AS root_id",
        "depth",
        "n_paths",
    )


SHORTEST_PATH_PARENTS_SQL = f"""{_FROM_COMPONENT_ROOTS}
SELECT child AS user_id, parent AS parent_id, links.root AS root_id, depth + 1 AS depth, n_paths
FROM links JOIN reached ON vertex = parent"""


def root_edge_credits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each edge's credit on shortest paths from the lowest user ID in its component."""
    return paths.edge_credits(_read_graph(spark, sf_dir)).selectExpr(
        "parent AS parent_id", "child AS child_id", "root AS root_id", "credit"
    )


ROOT_EDGE_CREDITS_SQL = f"""{_FROM_COMPONENT_ROOTS}
SELECT parent AS parent_id, child AS child_id, root AS root_id, credit FROM credits"""


def edge_betweenness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact shortest-path betweenness of every edge."""
    return paths.edge_betweenness(_read_graph(spark, sf_dir)).select(
        "src", "dst", "betweenness"
    )


EDGE_BETWEENNESS_SQL = f"""{_GRAPH}, {_search_ctes("SELECT src AS root FROM arcs")}
SELECT least(parent, child) AS src, greatest(parent, child) AS dst, sum(credit) / 2 AS betweenness
FROM credits GROUP BY ALL"""


def approx_bridge_edges(
    spark: SparkSession, sf_dir: str, percent: float = 1
) -> DataFrame:
    """Estimate the highest-betweenness edges from a fixed number of roots per component."""
    return bridge_edges(_read_graph(spark, sf_dir), percent)


def communities_after_cut(
    spark: SparkSession, sf_dir: str, threshold: float = 100
) -> DataFrame:
    """Return the communities left after removing edges with betweenness >= ``threshold``."""
    graph, scored_edges = _read_scored_graph(spark, sf_dir)
    cut = communities.cut_edges(scored_edges, threshold)
    membership = communities.assign_communities(graph, cut)
    return _rename_vertex_to_user_id(
        membership.join(communities.cut_degrees(cut), "vertex")
    )


def attribute_modularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the modularity of grouping users by gender, age band, occupation or postcode."""
    labels = read_table(spark, sf_dir, "viewers").withColumnRenamed("user_id", "vertex")
    return communities.modularity(corating_graph(spark, sf_dir), labels)


ATTRIBUTE_MODULARITY_SQL = f"""{_GRAPH},
valued AS (
    SELECT src AS vertex, unnest(['gender', 'age_band', 'occupation', 'postcode']) AS attribute,
        unnest([gender, age_band::TEXT, occupation::TEXT, postcode]) AS value
    FROM (SELECT DISTINCT src FROM arcs) LEFT JOIN viewers ON user_id = src),
shares AS (
    SELECT a.attribute, count(*) / (SELECT count(*) FROM arcs) AS of_ends,
        count(*) FILTER (a.value IS NOT DISTINCT FROM b.value) / (SELECT count(*) FROM arcs) inside
    FROM arcs JOIN valued a ON a.vertex = src
    JOIN valued b ON b.vertex = dst AND b.attribute = a.attribute GROUP BY a.attribute, a.value)
SELECT attribute, count(*) AS n_communities, round(sum(inside - of_ends ** 2), 9) AS modularity
FROM shares GROUP BY ALL"""


def community_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute modularity after each cut in descending betweenness order and flag the best cut."""
    return communities.modularity_sweep(*_read_scored_graph(spark, sf_dir))


def community_split_history(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write and reload every split caused by removing edges in descending betweenness order.

    ``communities_from_history`` can then derive the communities at any level without another BFS.
    """
    return write_and_reload(
        split_history(*_read_scored_graph(spark, sf_dir)),
        resolve_output_path(spark, output),
    )


def community_tracking_job(
    spark: SparkSession,
    sf_dir: str,
    old_before: str = "2023-07-01T00:00:00Z",
    output: str | None = None,
) -> DataFrame:
    """Store communities from ratings before ``old_before``, update them and report who moved.

    Writes the communities to ``communities`` and the result to ``changes`` under ``output``.
    """
    rating_log = read_table(spark, sf_dir, "ratings")
    output_dir = resolve_output_path(spark, output)
    old_communities = detect_user_communities(
        rating_log.where(F.col("rated_at") < F.to_timestamp(F.lit(old_before)))
    )
    CommunityStore(spark, f"{output_dir}/communities").apply(old_communities)
    ratings_path = table_path(sf_dir, "ratings")
    return track_communities(
        spark, f"{output_dir}/communities", ratings_path, f"{output_dir}/changes"
    ).table


def communities_per_component(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the best betweenness cut per component, so small communities are still detected."""
    return _rename_vertex_to_user_id(
        communities.best_communities_per_component(*_read_scored_graph(spark, sf_dir))
    )


def approx_best_communities(
    spark: SparkSession, sf_dir: str, quality: float = 0.8
) -> DataFrame:
    """Approximate the best betweenness cut using a coarse grid of levels.

    The cut achieves a guaranteed fraction of the best modularity gain.
    """
    graph, scored_edges = _read_scored_graph(spark, sf_dir)
    cut = communities.cut_edges(
        scored_edges, communities.near_best_threshold(graph, scored_edges, quality)
    )
    return _rename_vertex_to_user_id(communities.assign_communities(graph, cut))


def community_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each best-cut community's size and cohesion, to separate real groups from noise."""
    graph, scored_edges = _read_scored_graph(spark, sf_dir)
    membership = communities.best_communities(graph, scored_edges)
    return communities.describe_communities(graph.edges, membership)


def component_genre_profiles(
    spark: SparkSession, sf_dir: str, count: int = 3
) -> DataFrame:
    """Return the ``count`` most frequently rated ``genres`` values in each connected component."""
    pairs = materialize(read_pairs(spark, sf_dir))
    membership = _rename_vertex_to_user_id(connected_components(corating_edges(pairs)))
    movies = read_table(spark, sf_dir, "movies")
    return genre_profiles(pairs, membership, movies, "component_id", count)


COMPONENT_GENRE_PROFILES_SQL = f"""{_GRAPH}, {_COMPONENTS_CTES},
counts AS (
    SELECT component_id, genres, count(*) AS n_pairs
    FROM components JOIN pairs USING (user_id) JOIN movies USING (movie_id)
    WHERE genres IS NOT NULL GROUP BY ALL)
SELECT component_id,
    row_number() OVER (PARTITION BY component_id ORDER BY n_pairs DESC, genres)::INT AS genres_rank,
    genres, n_pairs, n_pairs / sum(n_pairs) OVER (PARTITION BY component_id) AS share
FROM counts QUALIFY genres_rank <= 3"""


def betweenness_file_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Read ratings.csv and write a sorted file of edge betweenness, with credit split equally."""
    lines = read_file_lines(spark, sf_dir, "ratings.csv")
    return graph_jobs.betweenness(
        spark, lines, resolve_output_path(spark, output)
    ).table


BETWEENNESS_FILE_JOB_SQL = f"""
WITH RECURSIVE {CSV_PAIRS_CTE}, pairs AS (SELECT DISTINCT user_id, movie_id FROM csv_pairs),
{_ARCS_CTE}, {_search_ctes("SELECT src AS root FROM arcs", claim="1")}
SELECT parent AS src, child AS dst, sum(credit) AS betweenness FROM credits
WHERE parent < child GROUP BY ALL"""


def communities_file_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Read ratings.csv and write the communities from the best equal-split betweenness cut."""
    lines = read_file_lines(spark, sf_dir, "ratings.csv")
    return graph_jobs.communities(
        spark, lines, resolve_output_path(spark, output)
    ).table


def betweenness_and_communities_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Read ratings.csv and write two files: betweenness truncated to one decimal, and its best cut."""
    lines = read_file_lines(spark, sf_dir, "ratings.csv")
    output_dir = resolve_output_path(spark, output)
    output_paths = f"{output_dir}/betweenness", f"{output_dir}/communities"
    return graph_jobs.betweenness_and_communities(spark, lines, *output_paths).table
