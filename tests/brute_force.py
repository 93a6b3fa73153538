"""Brute-force reference implementations of the operators in plain Python."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from statistics import fmean

import numpy as np


def build_profiles(ratings, by):
    """Group a ``{(user, movie): rating}`` dictionary into ``{entity: {key: rating}}``."""
    result = defaultdict(dict)
    for (user, movie), rating in ratings.items():
        entity, key = (user, movie) if by == "user" else (movie, user)
        result[entity][key] = rating
    return dict(result)


def pearson(a, b):
    xs, ys = (
        [profile[key] for key in sorted(a.keys() & b.keys())] for profile in (a, b)
    )
    return (
        float(np.corrcoef(xs, ys)[0, 1])
        if len(set(xs)) > 1 and len(set(ys)) > 1
        else 0.0
    )


def cosine(a, b, power=2):
    norms = [
        math.sqrt(sum(rating**power for rating in profile.values()))
        for profile in (a, b)
    ]
    return sum(a[key] * b[key] for key in a.keys() & b.keys()) / math.prod(norms)


def jaccard(a, b):
    return len(a.keys() & b.keys()) / len(a.keys() | b.keys())


MEASURES = {
    "pearson": pearson,
    "cosine": cosine,
    "cosine_sqrt_sum": lambda a, b: cosine(a, b, power=1),
    "jaccard": jaccard,
}


def top_neighbors(ratings, by, measure, n_neighbors):
    """Return ``{entity: [(similarity, neighbor), ...]}``, most similar first."""
    profiles = build_profiles(ratings, by)
    result = {}
    for entity, profile in profiles.items():
        others = profiles.keys() - {entity}
        scores = (
            (round(MEASURES[measure](profile, profiles[other]), 9), other)
            for other in others
        )
        result[entity] = sorted((pair for pair in scores if pair[0]), reverse=True)[
            :n_neighbors
        ]
    return result


def predict_item_based(ratings, model, user, movie):
    """Return the weighted mean of the user's ratings of the movie's neighbors, or None."""
    neighbors = model.get(movie, [])
    terms = [
        (w, ratings[user, other]) for w, other in neighbors if (user, other) in ratings
    ]
    return (
        abs(sum(w * r for w, r in terms) / sum(abs(w) for w, _ in terms))
        if terms
        else None
    )


def predict_user_based(ratings, user, movie):
    """Return the unclamped user-based prediction for a known user."""
    profiles = build_profiles(ratings, "user")
    profile, terms = profiles[user], []
    for other in profiles.values():
        if movie in other and (common_movies := profile.keys() & other.keys()):
            deviation = other[movie] - fmean(other[m] for m in common_movies)
            terms.append((round(pearson(profile, other), 9), deviation))
    total_weight = sum(abs(w) for w, _ in terms)
    offset = (
        sum(w * d for w, d in terms) / total_weight
        if total_weight
        else 0.01 if terms else 0
    )
    return fmean(profile.values()) + offset


def frequent_itemsets(baskets, min_support, strict=False):
    """Return ``{sorted items: support}`` by counting every subset of every basket."""
    item_counts = Counter(item for basket in baskets for item in basket)
    pruned_baskets = [
        sorted(i for i in basket if item_counts[i] >= min_support + strict)
        for basket in baskets
    ]
    counts = Counter(
        subset
        for items in pruned_baskets
        for size in range(len(items))
        for subset in combinations(items, size + 1)
    )
    return {subset: n for subset, n in counts.items() if n >= min_support}


def linkage(points, k=1):
    """Cluster ``{id: vector}``; return merges ``(a, b, distance, size)`` and the ``k`` clusters."""
    clusters = {point: [point] for point in sorted(points)}
    merges = []
    centroids = {point: np.array(points[point]) for point in clusters}
    while len(clusters) > k:
        ids = list(centroids)
        matrix = np.array(list(centroids.values()))
        distances = np.linalg.norm(matrix[:, None] - matrix, axis=2).round(9)
        distances[np.tril_indices(len(ids))] = np.inf
        i, j = np.unravel_index(distances.argmin(), distances.shape)
        a, b = ids[i], ids[j]
        clusters[a] += clusters.pop(b)
        del centroids[b]
        centroids[a] = np.mean([points[member] for member in clusters[a]], axis=0)
        merges.append((a, b, float(distances[i, j]), len(clusters[a])))
    return merges, clusters


def linkage_by_matrix(vectors, k, normalize=False):
    """Label rows by cluster as in ``linkage``, caching distances to handle thousands of points."""
    sums = np.array(vectors)
    sizes = np.ones(len(vectors))
    labels = np.arange(len(vectors))

    def compute_centroid(row):
        return sums[row] / (np.linalg.norm(sums[row]) if normalize else sizes[row])

    def compute_distances(row):
        row_distances = np.where(
            sizes > 0,
            np.linalg.norm(centroids - centroids[row], axis=1).round(9),
            np.inf,
        )
        row_distances[row] = np.inf
        return row_distances

    centroids = np.array([compute_centroid(row) for row in labels])
    distances = np.array([compute_distances(row) for row in labels])
    for _ in range(len(vectors) - k):
        a, b = np.unravel_index(distances.argmin(), distances.shape)
        sums[a], sizes[a], sizes[b] = sums[a] + sums[b], sizes[a] + sizes[b], 0
        centroids[a], labels[labels == b] = compute_centroid(a), a
        distances[b] = distances[:, b] = np.inf
        distances[a] = distances[:, a] = compute_distances(a)
    return labels.tolist()


def nearest_neighbors(points):
    """Yield ``(id, nearest neighbor, distance)`` for each point in ``{id: vector}``."""
    ids = sorted(points)
    matrix = np.array([points[point] for point in ids])
    for index, point in enumerate(ids):
        distances = np.linalg.norm(matrix - matrix[index], axis=1).round(9)
        distances[index] = np.inf
        yield point, ids[distances.argmin()], float(distances.min())


def build_adjacency(edges):
    result = defaultdict(set)
    for a, b in edges:
        result[a].add(b)
        result[b].add(a)
    return result


def search(adjacency, root):
    """Return ``{vertex: (depth, number of shortest paths, parents)}`` in breadth-first order."""
    visited, frontier = {root: (0, 1, [])}, {root}
    while frontier:
        next_frontier = {
            neighbor for vertex in frontier for neighbor in adjacency[vertex]
        } - visited.keys()
        for vertex in next_frontier:
            parents = sorted(adjacency[vertex] & frontier)
            visited[vertex] = (
                visited[parents[0]][0] + 1,
                sum(visited[p][1] for p in parents),
                parents,
            )
        frontier = next_frontier
    return visited


def edge_credits(adjacency, root, split="paths"):
    """Return the Girvan-Newman edge credits ``{(parent, child): credit}`` for one root."""
    visited = search(adjacency, root)
    vertex_credits = Counter()
    result = {}
    for vertex, (_, n_paths, parents) in reversed(visited.items()):
        for parent in parents:
            share = (
                1 / len(parents) if split == "equal" else visited[parent][1] / n_paths
            )
            result[parent, vertex] = share * (1 + vertex_credits[vertex])
            vertex_credits[parent] += result[parent, vertex]
    return result


def betweenness(edges, split="paths"):
    """Return ``{edge: score}``, ignoring paths that traverse an edge from its larger endpoint."""
    adjacency = build_adjacency(edges)
    scores = Counter()
    for root in list(adjacency):
        scores.update(edge_credits(adjacency, root, split))
    return {edge: scores[edge] for edge in edges}


def components(edges, vertices=()):
    """Return ``{vertex: smallest vertex in its connected component}``."""
    adjacency, result = build_adjacency(edges), {}
    for vertex in sorted({*adjacency, *vertices}):
        if vertex not in result:
            result.update(dict.fromkeys(search(adjacency, vertex), vertex))
    return result


def modularity(edges, community):
    m = len(edges)
    degree_sums = Counter(community[vertex] for edge in edges for vertex in edge)
    n_internal = sum(community[a] == community[b] for a, b in edges)
    return Fraction(
        4 * m * n_internal - sum(d * d for d in degree_sums.values()), 4 * m * m
    )


def threshold_cuts(levels):
    """Yield ``(threshold, modularity, communities)`` per cut of ``{edge: level}``, coarsest first."""
    vertices = set(build_adjacency(levels))
    previous = None
    for threshold in [None, *sorted(set(levels.values()), reverse=True)]:
        remaining_edges = [
            edge
            for edge, level in levels.items()
            if threshold is None or level < threshold
        ]
        if (community := components(remaining_edges, vertices)) != previous:
            yield threshold, modularity(list(levels), community), community
        previous = community


def community_splits(levels):
    """Yield ``(community, parent, threshold, size, parent size)`` for each new community."""
    for (_, _, before), (threshold, _, after) in pairwise(
        threshold_cuts(levels) if levels else []
    ):
        parent_sizes = Counter(before.values())
        for community, size in Counter(after.values()).items():
            if before[community] != community:
                yield community, before[community], threshold, size, parent_sizes[
                    before[community]
                ]


def best_cut(levels):
    return max(threshold_cuts(levels), key=lambda cut: cut[1])


def alternating_least_squares(ratings, user_factors, iterations, reg_param):
    """Return user and movie factors, starting from the initial user factors ``{id: vector}``."""

    def solve_factors(by, fixed_factors):
        result = {}
        for entity, profile in build_profiles(ratings, by).items():
            matrix = np.array([fixed_factors[other] for other in profile])
            penalty = reg_param * len(profile) * np.eye(matrix.shape[1])
            result[entity] = np.linalg.solve(
                matrix.T @ matrix + penalty, [*profile.values()] @ matrix
            )
        return result

    for _ in range(iterations):
        movie_factors = solve_factors("movie", user_factors)
        user_factors = solve_factors("user", movie_factors)
    return user_factors, movie_factors


def blocks(edges):
    """Return each biconnected component as ``{edge: (src weight, dst weight)}``.

    Two edges share a block unless removing some vertex disconnects them. An endpoint's weight counts
    the endpoint itself plus every vertex in its component that its removal disconnects from the edge.
    """
    vertices = set(build_adjacency(edges))
    labels = components(edges)
    labels_without = {
        v: components([e for e in edges if v not in e], vertices - {v})
        for v in vertices
    }

    def compute_weight(vertex, other):
        n_reachable = [*labels_without[vertex].values()].count(
            labels_without[vertex][other]
        )
        return [*labels.values()].count(labels[vertex]) - n_reachable

    edges_by_block = defaultdict(dict)
    for a, b in edges:
        block_key = tuple(labels_without[v][b if v == a else a] for v in vertices)
        edges_by_block[block_key][a, b] = compute_weight(a, b), compute_weight(b, a)
    return list(edges_by_block.values())
