"""End-to-end tests that run each job through the CLI, from input text files to output text files.

All input lines are synthetic, including the malformed ones.
"""

import json
from itertools import count

import pytest

from reelmine.cli import main
from reelmine.operators.tracking import CommunityStore
from reelmine.streaming.models import PredictionService
from tests.helpers import (
    PAIRS_SCHEMA,
    assert_rows,
    rows,
    rows_written,
    read_output_text,
    write_file,
)
from tests.odd_tables import write_tables

RATINGS_DAT = [
    *"1::2::5::0 2::2::3 3::2::4 1::10::4 2::10::2 9::2::1".split(),
    "",
    "3::10::?",
]
USERS_DAT = ["1::F::25", "2::M", "3::M", "x::M"]
MOVIES_DAT = ['2::"One", two (1999)::Comedy|Drama', "10::::Comedy"]
POINTS = [
    "0,0,0,0,a",
    "1,0,0,0,a",
    "",
    *"3,0,0,0,b 10,0,0,0,b 11.5,0,0,0,b 30,0,0,0,c 1,a".split(),
]

RATINGS_CSV = """
    userId,movieId,rating 1,10,1 1,10,5 1,20,3 1,30,4 1,40,5 2,10,4 2,20,2 2,30,3 2,40,5
    USERID,MOVIEID 3,10,1 3,20,5 3,30,2 3,40,2 1,99,3 12,10,4 broken""".split()
TESTS_CSV = ["userId,movieId", "12,10", "1,99", "1,40", "1,40"]

# Expected edge betweenness for a triangle and a diamond connected by a single bridge.
TWO_COMMUNITY_BETWEENNESS = {
    (0, 1): 5.0,
    (0, 2): 1.0,
    (1, 2): 5.0,
    (1, 3): 12.0,
    (3, 4): 4.5,
    (3, 5): 4.0,
    (3, 10): 4.5,
    (4, 5): 1.5,
    (5, 10): 1.5,
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that writes list arguments to files and returns the job report."""
    file_ids = count()

    def run_command(*args, exit_code=0):
        argv = [
            (
                write_file(tmp_path, f"in{next(file_ids)}", arg)
                if type(arg) is list
                else str(arg)
            )
            for arg in args
        ]
        assert main(argv) == exit_code
        captured = capsys.readouterr()
        return captured.err if exit_code else json.loads(captured.out)

    return run_command


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_movie_means(run, out):
    report = run("movie-means", USERS_DAT, RATINGS_DAT, out, "--single-file")
    assert out.read_text() == "2,F,5.0\n2,M,3.5\n10,F,4.0\n10,M,2.0\n"
    assert report["skipped_lines"] == 3
    assert report["lines"]["ratings"] == {
        "ok": 6,
        "empty": 1,
        "header": 0,
        "malformed": 1,
    }
    assert "already exists" in run(
        "movie-means", USERS_DAT, RATINGS_DAT, out, exit_code=1
    )


def test_rating_lines_are_counted_without_valid_users(run, out):
    report = run("movie-means", ["x::M"], RATINGS_DAT, out)
    assert report["lines"]["ratings"] == {
        "ok": 6,
        "empty": 1,
        "header": 0,
        "malformed": 1,
    }


def test_genres_means(run, out):
    run("genres-means", USERS_DAT, RATINGS_DAT, MOVIES_DAT, out)
    assert (
        read_output_text(out)
        == "Comedy,F,4.0\nComedy,M,2.0\nComedy|Drama,F,5.0\nComedy|Drama,M,3.5\n"
    )


@pytest.mark.parametrize("case, expected", [(1, "(2), (10)\n(2, 10)\n"), (2, "(1)\n")])
def test_cohort_sets_include_lines_without_valid_rating(run, out, case, expected):
    run("cohort-sets", case, RATINGS_DAT, USERS_DAT, 1, out)
    assert read_output_text(out / f"frequent_sets.case{case}_1.txt") == expected


def test_basket_sets(run, out):
    lines = ["1,7", "2,7", "1,8", "02,8", "2,8", "3,8", "3,9", "user,movie"]
    report = run("basket-sets", lines, "movie", 3000, out, "--max-percent", 50)
    assert read_output_text(out) == "(1), (2), (3)\n\n(1, 2)\n\n"
    assert (report["support"], report["skipped_lines"]) == (2, 1)


def test_user_based_predictions(run, out):
    report = run("predict-user-based", RATINGS_CSV, TESTS_CSV, out)
    assert read_output_text(out) == "UserId,MovieId,Pred_rating\n1,40,5.0\n1,99,4.0\n"
    assert report["lines"]["ratings"]["header"] == 2
    assert list(report["errors"].values()) == [
        2,
        pytest.approx(0.5**0.5),
        1,
        1,
        0,
        0,
        0,
    ]


def test_item_based_predictions(run, out):
    report = run("predict-item-based", RATINGS_CSV, TESTS_CSV, out)
    assert (
        read_output_text(out)
        == "User_Id,Movie_Id,Pred_Ratings\n1,40,2.0\n1,99,4.0\n12,10,-1.0\n"
    )
    assert read_output_text(f"{out}.outliers").splitlines()[1:] == ["12,10,-1.0"]
    assert (report["n_outliers"], report["errors"]["errors_4_up"]) == (1, 1)


def test_factor_predictions(run, out):
    report = run("predict-factors", RATINGS_CSV, TESTS_CSV, out, "--iterations", 3)
    header, model_line, fallback_line = read_output_text(out).splitlines()
    assert (header, fallback_line) == ("UserId,MovieId,Pred_rating", "1,99,4.0")
    assert 0 <= float(model_line.removeprefix("1,40,")) <= 5
    assert report["errors"]["n_pairs"] == 2


def test_cluster_report(run, out):
    assert run("cluster-points", POINTS, 3, out)["n_wrong"] == 1
    assert read_output_text(out).splitlines() == [
        "cluster:a",
        "[0.0, 0.0, 0.0, 0.0, 'a']",
        "[1.0, 0.0, 0.0, 0.0, 'a']",
        "[3.0, 0.0, 0.0, 0.0, 'b']",
        "Number of points in this cluster:3",
        "",
        "cluster:b",
        "[10.0, 0.0, 0.0, 0.0, 'b']",
        "[11.5, 0.0, 0.0, 0.0, 'b']",
        "Number of points in this cluster:2",
        "",
        "cluster:c",
        "[30.0, 0.0, 0.0, 0.0, 'c']",
        "Number of points in this cluster:1",
        "",
        "Number of points wrongly assigned:1",
    ]


def test_graph_output_files(run, out):
    lines = [
        f"{user},{3 * edge_index + offset}"
        for edge_index, edge in enumerate(TWO_COMMUNITY_BETWEENNESS)
        for user in edge
        for offset in range(3)
    ]
    run("betweenness", lines, out / "scores")
    run("communities", lines, out / "groups")
    run("betweenness-and-communities", lines, out / "truncated", out / "spaced")
    expected = "".join(
        f"({a},{b},{score})\n" for (a, b), score in TWO_COMMUNITY_BETWEENNESS.items()
    )
    assert (
        read_output_text(out / "scores")
        == read_output_text(out / "truncated")
        == expected
    )
    assert read_output_text(out / "groups") == "[0,1,2]\n[3,4,5,10]\n"
    assert read_output_text(out / "spaced") == "[0, 1, 2]\n[3, 4, 5, 10]\n"


@pytest.mark.parametrize(
    "command, inputs, table, first_row, quarantined",
    [
        ("load-ratings", [RATINGS_DAT], "ratings", (1, 1, 2, 5.0), [(8, "3::10::?")]),
        ("load-users", [USERS_DAT], "users", (1, 1, "F", 1), [(4, "x::M")]),
        (
            "load-movies",
            [MOVIES_DAT],
            "movies",
            (1, 2, '"One", two (1999)', "Comedy|Drama"),
            [],
        ),
        ("load-points", [POINTS], "points", (1, [0.0] * 4, "a"), [(8, "1,a")]),
        (
            "load-ratings-and-tests",
            [RATINGS_CSV, TESTS_CSV],
            "test_pairs",
            (2, 12, 10),
            [],
        ),
    ],
)
def test_loaders_write_table_and_quarantine_malformed_lines(
    spark, run, out, command, inputs, table, first_row, quarantined
):
    run(command, *inputs, out)
    assert rows(spark.read.parquet(f"{out}/{table}"))[0] == first_row
    assert rows(spark.read.parquet(f"{out}/quarantine/{table}")) == quarantined


def test_strict_loading_fails_before_writing(run, out):
    assert "line 8" in run("load-ratings", RATINGS_DAT, out, "--strict", exit_code=1)
    assert not out.exists()


def test_runs_query_by_name(spark, run, tmp_path, out):
    write_tables(tmp_path, {"ratings": [(1, 1, 7, 2.0, None), (2, 1, 8, None, None)]})
    assert run("query", "user_baskets", tmp_path, out)["n_rows"] == 1
    assert rows(spark.read.parquet(str(out))) == [(1, 2, "7,8")]


def test_prediction_job_materializes_ratings_once(run, out):
    extra_ratings = [f"{user},{1000 + user},3" for user in range(100, 600)]
    with rows_written() as counts:
        run("predict-user-based", RATINGS_CSV + extra_ratings, TESTS_CSV, out)
    assert sum(n_rows >= len(extra_ratings) for n_rows in counts) == 1


def test_train_fold_in_and_score_as_separate_commands(spark, run, tmp_path, out):
    all_ratings = [(3 * u + m, u, m, m + 1.0, None) for u in range(4) for m in range(3)]
    for name, ratings in (("old", all_ratings[:9]), ("new", all_ratings)):
        (tmp_path / name).mkdir()
        write_tables(
            tmp_path / name, {"ratings": ratings, "test_pairs": [(3, 2), (3, 9)]}
        )
    model = tmp_path / "model"
    updated_model = tmp_path / "folded"
    run(
        "train-factors",
        tmp_path / "old/ratings.parquet",
        model,
        "--rank",
        2,
        "--iterations",
        3,
    )
    run("fold-in-users", model, tmp_path / "new/ratings.parquet", updated_model)
    run("score-factors", updated_model, tmp_path / "new/test_pairs.parquet", out)
    assert_rows(
        spark.read.parquet(str(out)), [(3, 2, 3.0), (3, 9, None)], tolerance=0.2
    )


def test_refreshed_model_scores_previously_unseen_movie(spark, run, tmp_path, out):
    all_ratings = [(3 * u + m, u, m, m + 1.0, None) for m in range(3) for u in range(4)]
    for name, ratings in (("old", all_ratings[:8]), ("new", all_ratings)):
        (tmp_path / name).mkdir()
        write_tables(tmp_path / name, {"ratings": ratings, "test_pairs": [(3, 2)]})
    model = tmp_path / "model"
    refreshed = tmp_path / "refreshed"
    run(
        "train-factors",
        tmp_path / "old/ratings.parquet",
        model,
        "--rank",
        2,
        "--iterations",
        2,
    )
    run(
        "refresh-factors",
        model,
        tmp_path / "new/ratings.parquet",
        refreshed,
        "--iterations",
        1,
    )
    run("score-factors", refreshed, tmp_path / "new/test_pairs.parquet", out)
    assert_rows(spark.read.parquet(str(out)), [(3, 2, 3.0)], tolerance=0.2)


def test_query_outputs_persist_for_later_commands(spark, run, tmp_path, out):
    pairs = [
        (u, 3 * n + m)
        for n, edge in enumerate(TWO_COMMUNITY_BETWEENNESS)
        for u in edge
        for m in range(3)
    ]
    write_tables(
        tmp_path, {"ratings": [(n, *pair, 3.0, None) for n, pair in enumerate(pairs)]}
    )
    _, history = run("query", "community_split_history", tmp_path, tmp_path / "splits")[
        "outputs"
    ]
    run("communities-at", history, 12, out)
    assert rows(spark.read.parquet(str(out))) == [
        (u, 3 * (u >= 3)) for u in (0, 1, 2, 3, 4, 5, 10)
    ]


def test_two_pass_mining_writes_only_globally_frequent_itemsets(run, tmp_path, out):
    # Movie 9 is a candidate only in the partition that holds the even user IDs.
    pairs = [
        *((user, movie) for user in range(4) for movie in (2, 10)),
        (0, 9),
        (2, 9),
        (1, None),
    ]
    write_tables(
        tmp_path, {"ratings": [(n, *pair, None, None) for n, pair in enumerate(pairs)]}
    )
    report = run("partitioned-sets", tmp_path / "ratings.parquet", 4, out)
    assert (report["n_sets"], report["n_rejected"]) == (3, 4)
    assert read_output_text(out) == "(2), (10)\n\n(2, 10)\n\n"


def test_train_clusters_and_classify_as_separate_commands(spark, run, tmp_path, out):
    specimens = [
        (1, None, [2.0, 0, 0, 0], "a"),
        (2, 5, [13.0, 0, 0, 0], "c"),
        (3, 5, [1.0], "a"),
    ]
    write_tables(tmp_path, {"specimens": specimens})
    assert run("train-clusters", POINTS, 3, tmp_path / "model")["skipped_lines"] == 2
    report = run(
        "classify-points", tmp_path / "model", tmp_path / "specimens.parquet", out
    )
    assert [report[name] for name in ("n_points", "n_outside", "n_wrong")] == [2, 1, 1]
    expected = [(1, 1, "a", 2 / 3, False, False), (2, 5, "b", 2.25, True, True)]
    assert_rows(spark.read.parquet(str(out)), expected)


def test_community_tracking_updates_store_idempotently(spark, run, tmp_path):
    def run_tracking(name, *groups):
        pairs = [
            (u, 3 * n + m)
            for n, group in enumerate(groups)
            for u in group
            for m in range(3)
        ]
        (folder := tmp_path / name).mkdir()
        write_tables(
            folder,
            {"ratings": [(n, *pair, None, None) for n, pair in enumerate(pairs)]},
        )
        report = run(
            "track-communities",
            store_dir,
            folder / "ratings.parquet",
            folder / "changes",
        )
        return report["n_updated"], rows(spark.read.parquet(str(folder / "changes")))

    store_dir = tmp_path / "communities"
    new_groups = [(0, 2, 3), (1, 5, 6)]
    assert run_tracking("first", (1, 2, 3), (5, 6, 7))[0] == 6
    assert run_tracking("second", *new_groups) == (
        6,
        [
            (0, 0, None, None, "joined"),
            (1, 1, 1, 0, "moved"),
            (2, 0, 1, 0, "stayed"),
            (3, 0, 1, 0, "stayed"),
            (5, 1, 5, 1, "stayed"),
            (6, 1, 5, 1, "stayed"),
            (7, None, 5, 1, "left"),
        ],
    )
    store = CommunityStore(spark, str(store_dir))
    batches = sorted(store_dir.iterdir())
    assert store.apply(spark.read.parquet(str(tmp_path / "second/changes"))) == 0
    assert (
        run_tracking("third", *new_groups)[0] == 0
        and sorted(store_dir.iterdir()) == batches
    )
    assert rows(store.read()) == sorted(
        (u, min(group)) for group in new_groups for u in group
    )


def test_follow_builds_model_once_and_resumes(spark, run, tmp_path, out):
    write_tables(tmp_path, {"ratings": [(1, 1, 7, 2.0, None)]})
    input_dir = str(tmp_path / "inbox")
    for request in [(1, 8), (2, 7)]:
        spark.createDataFrame([request], PAIRS_SCHEMA).write.mode("append").parquet(
            input_dir
        )
        run("follow", "prediction-requests", input_dir, out, "--tables", tmp_path)
    assert rows(PredictionService(spark, str(out)).result()) == [
        (1, 8, 2.0),
        (2, 7, -1.0),
    ]
    assert len(list((out / "versions").iterdir())) == 1
