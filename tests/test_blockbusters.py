"""Test neighbours, similar pairs and predictions when several hot-key movies share most raters."""

import random
from itertools import combinations

import pytest

from reelmine.operators import similarity
from reelmine.operators.blockbusters import HotKeyGroups
from reelmine.operators.overlap import HotKeys
from tests import brute_force
from tests.helpers import assert_rows, make_ratings_df


def _make_ratings():
    """Generate ratings for three hot-key movies and one rare movie per three users.

    The users with the largest IDs rate additional rare movies.
    """
    rng = random.Random(4)
    hot_ratings = {
        (u, m): rng.choice([1, 4.5]) for u in range(90) for m in (-1, -2, -3)
    }
    rare_ratings = {(u, u // 3): rng.randint(1, 10) / 2 for u in range(75)}
    extra_ratings = {
        (u, m): rng.randint(1, 10) / 2
        for u in range(50, 90)
        for m in (100 + u % 7, u // 9)
    }
    return (
        {pair: rating for pair, rating in hot_ratings.items() if rng.random() < 0.9}
        | rare_ratings
        | extra_ratings
    )


SAMPLE_RATINGS = _make_ratings()


@pytest.fixture
def ratings(spark):
    df = make_ratings_df(spark, SAMPLE_RATINGS)
    entries = similarity.build_entries(df, "user")
    assert HotKeyGroups.if_cheaper(entries, HotKeys.of(entries), n_aside=2)
    return df


def test_jaccard_similarity_matches_brute_force(ratings):
    profiles = brute_force.build_profiles(SAMPLE_RATINGS, "user")
    actual = similarity.jaccard_similarity(
        ratings, "user", min_common=3, min_similarity=0.5
    )
    assert_rows(
        actual.select("user_a", "user_b", "similarity"),
        [
            (a, b, score)
            for a, b in combinations(sorted(profiles), 2)
            if len(profiles[a].keys() & profiles[b]) >= 3
            and (score := brute_force.jaccard(profiles[a], profiles[b])) >= 0.5
        ],
    )


def _make_half_star_ratings(n_hot_movies, n_users=110):
    """Generate ratings where most users rate each hot-key movie and a few share a rare movie.

    Some users have zero rating variance, and some have identical profiles.
    """
    rng = random.Random(n_hot_movies)
    hot_movies = range(-n_hot_movies, 0)
    pairs = [
        (u, m)
        for u in range(n_users)
        for m in (*hot_movies, u // 3)
        if rng.random() < 0.85
    ]
    base_ratings = {
        (u, m): 3.0 if u % 20 == 0 else rng.randint(1, 10) / 2 for u, m in pairs
    }
    return base_ratings | {
        (2**60 + n, m): base_ratings[1, m]
        for m in hot_movies
        if (1, m) in base_ratings
        for n in range(9)
    }
