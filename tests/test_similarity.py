"""Test overlaps, similarities and neighbours against brute force, with user and movie skew."""

from itertools import combinations

import pytest

from reelmine.operators import similarity
from reelmine.operators.overlap import PrefixFilterSearch, compute_overlaps
from reelmine.operators.similarity import build_entries
from tests import brute_force
from tests.helpers import (
    assert_rows,
    make_ratings_df,
    rows,
    rows_written,
    make_skewed_ratings,
)

SAMPLE_RATINGS = make_skewed_ratings(seed=1)


def _iter_corated_pairs(by, min_common=1):
    profiles = brute_force.build_profiles(SAMPLE_RATINGS, by)
    for a, b in combinations(sorted(profiles), 2):
        if len(common_keys := profiles[a].keys() & profiles[b].keys()) >= min_common:
            yield a, b, profiles[a], profiles[b], common_keys


def _to_ranked_rows(model):
    return [
        (entity, rank, neighbor, score)
        for entity, neighbors in model.items()
        for rank, (score, neighbor) in enumerate(neighbors, 1)
    ]


@pytest.mark.parametrize(
    "by, min_common", [("user", 1), ("user", 2), ("user", 3), ("movie", 6)]
)
def test_overlaps_include_keys_excluded_from_prefix(spark, tiny_limits, by, min_common):
    overlaps_df = compute_overlaps(
        build_entries(make_ratings_df(spark, SAMPLE_RATINGS), by), min_common
    )
    assert_rows(
        overlaps_df.select(
            "entity_a", "entity_b", "n_common", "sum_a", "sum_bb", "sum_ab"
        ),
        [
            (
                a,
                b,
                len(keys),
                *map(sum, zip(*((x[k], y[k] ** 2, x[k] * y[k]) for k in keys))),
            )
            for a, b, x, y, keys in _iter_corated_pairs(by, min_common)
        ],
    )


@pytest.mark.parametrize("n_aside", [1, 3])
def test_overlap_counts_are_independent_of_excluded_key_count(
    spark, tiny_limits, n_aside
):
    pairs_df = PrefixFilterSearch(
        build_entries(make_ratings_df(spark, SAMPLE_RATINGS), "user"), n_aside
    ).pairs(4)
    expected = [
        (a, b, len(keys)) for a, b, _, _, keys in _iter_corated_pairs("user", 4)
    ]
    assert_rows(pairs_df.select("entity_a", "entity_b", "n_common"), expected)


def test_hot_key_generates_no_candidate_pairs(spark):
    users_df = spark.range(20_000)
    ratings_df = users_df.selectExpr(
        "id AS user_id", "explode(array(-1, id DIV 2)) AS movie_id"
    )
    candidates_df = PrefixFilterSearch(build_entries(ratings_df, "user")).pairs()
    assert rows(candidates_df.groupBy("n_common").count()) == [(2, 10_000)]


def test_fewer_hot_keys_than_min_common_generate_no_candidate_pairs(spark):
    movie_id_expr = "explode(sequence(-6L, -1L) || array(id DIV 2)) AS movie_id"
    ratings_df = spark.range(30_000).selectExpr("id AS user_id", movie_id_expr)
    overlaps_df = compute_overlaps(build_entries(ratings_df, "user"), 7)
    assert rows(overlaps_df.groupBy("n_common").count()) == [(7, 15_000)]


def test_pearson_cosine_and_jaccard_match_brute_force(spark):
    ratings_df = make_ratings_df(spark, SAMPLE_RATINGS)
    columns = ["movie_a", "movie_b", "similarity"]
    assert_rows(
        similarity.pearson_similarity(ratings_df, "movie").select(*columns),
        [
            (a, b, brute_force.pearson(x, y))
            for a, b, x, y, _ in _iter_corated_pairs("movie")
        ],
    )
    assert_rows(
        similarity.cosine_similarity(ratings_df, "movie").select(
            *columns, "similarity_sqrt_sum"
        ),
        [
            (a, b, brute_force.cosine(x, y), brute_force.cosine(x, y, power=1))
            for a, b, x, y, _ in _iter_corated_pairs("movie")
        ],
    )
    jaccard_scores = [
        (a, b, brute_force.jaccard(x, y))
        for a, b, x, y, _ in _iter_corated_pairs("movie", 2)
    ]
    assert_rows(
        similarity.jaccard_similarity(ratings_df, "movie", 2, 0.25).select(*columns),
        [row for row in jaccard_scores if row[2] >= 0.25],
    )


def test_pearson_is_zero_for_constant_ratings_despite_float_rounding(spark):
    ratings = {(1, movie): 3.3 for movie in range(7)} | {
        (2, movie): movie for movie in range(7)
    }
    pair = similarity.pearson_similarity(
        make_ratings_df(spark, ratings), "user"
    ).first()
    assert pair.similarity == 0


@pytest.mark.parametrize(
    "by, least, min_common", [("movie", 0.3, 1), ("user", 0.7, 2), ("user", 1, 1)]
)
def test_cosine_threshold_keeps_all_qualifying_pairs(
    spark, tiny_limits, by, least, min_common
):
    # Add two users with proportional ratings and one with a zero norm.
    ratings = SAMPLE_RATINGS | {
        (1000 + n, movie): n * (0.5 + movie) for n in (0, 1, 3) for movie in (0, 1)
    }
    profiles = brute_force.build_profiles(
        {pair: r for pair, r in ratings.items() if r}, by
    )
    similarities_df = similarity.cosine_similarity(
        make_ratings_df(spark, ratings), by, min_common, least
    )
    expected = [
        (a, b, score, brute_force.cosine(profiles[a], profiles[b], power=1))
        for a, b in combinations(sorted(profiles), 2)
        if len(profiles[a].keys() & profiles[b]) >= min_common
        and round(score := brute_force.cosine(profiles[a], profiles[b]), 9) >= least
    ]
    assert expected
    assert_rows(similarities_df.drop("n_common"), expected)


def test_hot_user_generates_no_pairs_below_cosine_threshold(spark):
    # User -1 gives every movie pair a cosine of at least 1/3, which is just below the threshold.
    user_id_expr = "explode(array(-1, id DIV 2, 1000000 + id)) AS user_id"
    ratings_df = spark.range(100_000).selectExpr(
        user_id_expr, "id AS movie_id", "4D AS rating"
    )
    with rows_written() as row_counts:
        similarities_df = similarity.cosine_similarity(
            ratings_df, "movie", min_similarity=0.334
        )
    assert similarities_df.count() == 50_000 and max(row_counts) <= 400_000
