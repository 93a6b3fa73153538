"""Similarity scores and upper bounds for *profiles*, the entities' values on the hot keys.

Each ``SimilarityMetric`` embeds profiles in a space where a bounding box gives an upper bound on
the score of any profile inside it.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelmine.functions.numbers import DECIMALS, HALF_UP_FACTOR, VARIANCE_TOLERANCE

_SCALE = 10.0**DECIMALS
# Square tiles of this size fit in the CPU cache.
_TILE_SIDE = 112
# Tolerance for the precision that ``arccos`` loses near -1 and 1.
_ANGLE_ERROR = 1e-7
# Scale up the key-presence dimensions so that a search tree splits on them first.
_KEYS_FIRST = 1024


class Profiles(NamedTuple):
    """Profile matrices with one row per profile and one column per hot key."""

    #: The value for each key, or 0 if the entity lacks the key.
    values: np.ndarray
    #: Presence mask: 1 if the entity has the key, otherwise 0.
    held: np.ndarray
    #: A single column with the metric-specific norm, which accounts for the entity's other keys.
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, hot_col: str = "hot") -> Profiles:
        """Build profiles from a non-empty list column and an optional ``norm`` column.

        Null list elements mark missing keys.
        """
        lists = pa.chunked_array(rows[hot_col]).combine_chunks()
        values = lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
        norms = np.asarray(
            rows["norm"] if "norm" in rows.column_names else np.ones(len(lists))
        )
        mask = ~np.isnan(values)
        return cls(
            np.where(mask, values, 0.0),
            mask.astype(float),
            norms.astype(float)[:, None],
        )

    def take(self, indices: np.ndarray | slice) -> Profiles:
        return Profiles(*(field[indices] for field in self))


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores to match ``functions.numbers.round_half_up``."""
    return np.rint(scores * (_SCALE * HALF_UP_FACTOR)) / _SCALE


def all_against_all(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the dot product of every row of ``a`` with every row of ``b``."""
    return a @ b.T


def row_by_row(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the dot product of each row of ``a`` with the corresponding row of ``b``."""
    return np.einsum("ij,ij->i", a, b)


def compute_pair_sums(
    a: Profiles,
    b: Profiles,
    dot: Callable[[np.ndarray, np.ndarray], np.ndarray] = all_against_all,
) -> dict[str, np.ndarray]:
    """Return the ``compute_overlaps`` statistics over the hot keys shared by each profile pair."""
    return {
        "n_common": dot(a.held, b.held),
        "sum_a": dot(a.values, b.held),
        "sum_b": dot(a.held, b.values),
        "sum_aa": dot(a.values**2, b.held),
        "sum_bb": dot(a.held, b.values**2),
        "sum_ab": dot(a.values, b.values),
    }


def _compute_correlations(sums: dict[str, np.ndarray]) -> np.ndarray:
    """Compute Pearson correlations in place, overwriting the sums of squares and of products."""
    n, sum_a, sum_b, variance_a, variance_b, covariance = sums.values()
    for variance, total in ((variance_a, sum_a), (variance_b, sum_b)):
        squared_total = total * total
        variance *= n
        variance -= squared_total
        squared_total *= VARIANCE_TOLERANCE
        np.putmask(variance, variance <= squared_total, np.inf)
    variance_a *= variance_b
    covariance *= n
    covariance -= np.multiply(sum_a, sum_b, out=variance_b)
    return np.divide(covariance, np.sqrt(variance_a, out=variance_a), out=covariance)


def sum_weighted_deviations(
    queries: Profiles, raters: Profiles, counts: np.ndarray, rating_sums: np.ndarray
) -> np.ndarray:
    """Sum the raters' weighted deviations, absolute weights and overlap count for each query.

    Each rater profile represents ``counts`` users whose ratings of the movie total ``rating_sums``.
    The weight matrix is materialised only one small tile at a time.
    """
    result = np.zeros((len(queries.held), 3))
    for start in range(0, len(result), _TILE_SIDE):
        query_tile = queries.take(slice(start, start + _TILE_SIDE))
        for rater_slice in (
            slice(i, i + _TILE_SIDE) for i in range(0, len(counts), _TILE_SIDE)
        ):
            sums = compute_pair_sums(query_tile, raters.take(rater_slice))
            weights = round_scores(_compute_correlations(sums))
            n_common = sums["n_common"]
            weighted_means = weights * sums["sum_b"] / np.maximum(n_common, 1)
            result[start : start + _TILE_SIDE] += np.column_stack(
                [
                    weights @ rating_sums[rater_slice]
                    - weighted_means @ counts[rater_slice],
                    np.abs(weights) @ counts[rater_slice],
                    np.minimum(n_common, 1) @ counts[rater_slice],
                ]
            )
    return result


class SimilarityMetric(ABC):
    """A profile similarity metric with the embedding and upper bound needed for tree search."""

    #: Whether the score depends on the values rather than only on which keys are present.
    uses_values = True

    @abstractmethod
    def scores(self, a: Profiles, b: Profiles) -> np.ndarray:
        """Return the pairwise scores between two sets of profiles, with 0 where undefined."""

    @abstractmethod
    def embed(self, profiles: Profiles) -> np.ndarray:
        """Map each profile to a finite point. Profiles that score similarly should be nearby."""

    @abstractmethod
    def bound(self, a: Profiles, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return an upper bound on each profile's score against any profile in a bounding box.

        The bound is ``-inf`` where the only possible score is 0.
        """


class Cosine(SimilarityMetric):
    """Cosine similarity: the dot product of two profiles over the square roots of their norms."""

    def scores(self, a: Profiles, b: Profiles) -> np.ndarray:
        products = a.values @ b.values.T
        lengths = np.sqrt(a.norms) * np.sqrt(b.norms).T
        if a.norms.all() and b.norms.all():
            return products / lengths
        return np.divide(
            products, lengths, out=-np.sign(a.held @ b.held.T), where=lengths != 0
        )

    def embed(self, profiles: Profiles) -> np.ndarray:
        scaled = profiles.values / np.sqrt(
            np.where(profiles.norms > 0, profiles.norms, np.inf)
        )
        return np.column_stack([scaled, row_by_row(scaled, scaled)])

    def bound(self, a: Profiles, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        points = self.embed(a)
        queries = points[:, :-1]
        max_sq_norm = high[-1]
        low = low[:-1]
        high = high[:-1]
        corner_bound = np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low
        distance_bound = (
            points[:, -1] + max_sq_norm - _squared_distance_to_box(queries, low, high)
        ) / 2
        return np.minimum(corner_bound, distance_bound)


@dataclass(frozen=True)
class Jaccard(SimilarityMetric):
    """Jaccard similarity of the key sets, or 0 if fewer than ``min_common`` keys are shared.

    A profile's norm is its total number of keys.
    """

    min_common: int = 1
    uses_values = False

    def scores(self, a: Profiles, b: Profiles) -> np.ndarray:
        n_common = a.held @ b.held.T
        return (
            n_common * (n_common >= self.min_common) / (a.norms + b.norms.T - n_common)
        )

    def embed(self, profiles: Profiles) -> np.ndarray:
        n_cold = profiles.norms - profiles.held.sum(axis=1, keepdims=True)
        return np.hstack([profiles.held, 1 / profiles.norms, 1 / (1 + n_cold)])

    def bound(self, a: Profiles, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        max_common = a.held @ high[:-2]
        min_size = 1 / high[-2]
        min_cold = 1 / high[-1] - 1
        min_unshared = np.maximum(
            (1 - a.held) @ low[:-2] + min_cold, min_size - max_common
        )
        upper_bound = max_common / (a.norms[:, 0] + min_unshared)
        return np.where(max_common >= self.min_common, upper_bound, -np.inf)


class Pearson(SimilarityMetric):
    """Pearson correlation: the cosine similarity of two profiles centred over their common keys.

    The embedding consists of the standardised values and the key-presence mask. A bounding box
    gives only a trivial bound unless all its profiles share the same keys with the query profile.
    """

    def scores(self, a: Profiles, b: Profiles) -> np.ndarray:
        return _compute_correlations(compute_pair_sums(a, b))

    def embed(self, profiles: Profiles) -> np.ndarray:
        standardised, _ = _standardise(profiles.values, profiles.held)
        return np.hstack([standardised, _KEYS_FIRST * profiles.held])

    def bound(self, a: Profiles, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        (low, keys_in_all), (high, keys_in_any) = low.reshape(2, -1), high.reshape(
            2, -1
        )
        keys_in_all = keys_in_all / _KEYS_FIRST
        keys_in_any = keys_in_any / _KEYS_FIRST
        bounds = np.where(a.held @ keys_in_any >= 2, 1.0, -np.inf)
        refinable = np.flatnonzero(
            (bounds > 0) & (a.held @ (keys_in_any - keys_in_all) == 0)
        )
        if not len(refinable):
            return bounds
        common_keys = a.held[refinable] * keys_in_all
        queries, query_lengths = _standardise(a.values[refinable], common_keys)
        # The box is enclosed in a cone with its apex at the origin and its axis through the centre.
        axis, distance = _standardise((low + high) / 2, common_keys)
        radius = np.sqrt(common_keys @ ((high - low) / 2) ** 2)
        half_angle = np.where(
            radius < distance,
            np.arcsin(np.minimum(radius / np.maximum(distance, 1e-9), 1)),
            np.pi,
        )
        angle = (
            np.arccos(row_by_row(queries, axis).clip(-1, 1)) - half_angle - _ANGLE_ERROR
        )
        angle_bound = np.cos(np.where(distance > 1e-6, np.maximum(angle, 0), 0))
        # If a query has all of the box's keys, the points need no re-standardising and lie on the
        # unit sphere, so the distance bound applies.
        has_all_keys = common_keys.sum(axis=1) == keys_in_any.sum()
        distance_bound = np.where(
            has_all_keys, 1 - _squared_distance_to_box(queries, low, high) / 2, 1
        )
        bounds[refinable] = np.where(
            query_lengths > 0, np.minimum(angle_bound, distance_bound), -np.inf
        )
        return bounds


def _standardise(values: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centre each row over the keys in ``mask`` and scale it to unit length.

    Returns the scaled rows and their lengths before scaling. Constant rows become zero vectors.
    """
    means = (values * mask).sum(axis=1, keepdims=True) / mask.sum(axis=1, keepdims=True)
    centred = (values - means) * mask
    lengths = np.sqrt(row_by_row(centred, centred))
    return centred / np.where(lengths > 0, lengths, 1)[:, None], lengths


def _squared_distance_to_box(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    deltas = points - points.clip(low, high)
    return row_by_row(deltas, deltas)
