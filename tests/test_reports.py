"""Tests for the exact text format of the output files."""

import pytest

from reelmine.settings import TASK_ROWS
from reelmine.sources import reports
from tests.helpers import configured, read_output_text

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_is_sorted_numerically_with_single_header(spark, tmp_path, single_file):
    df = spark.range(30).selectExpr(
        "(id * 7) % 30 AS id", "if(id = 0, NULL, 'a\"b') AS s", "0.5D AS x"
    )
    with configured(spark, NO_COALESCE_CONFIG):
        reports.write_sorted_csv(
            df, str(tmp_path / "out"), ["id"], "Id,S,X", single_file
        )
    expected = ["Id,S,X", "0,,0.5", *(f'{i},a"b,0.5' for i in range(1, 30))]
    assert read_output_text(tmp_path / "out").splitlines() == expected
    assert (tmp_path / "out").is_file() == single_file


@pytest.mark.parametrize("single_file", [False, True])
def test_existing_output_is_not_overwritten(spark, tmp_path, single_file):
    (tmp_path / "out").write_text("mine")
    with pytest.raises(FileExistsError):
        reports.write_sorted_csv(
            spark.range(1), str(tmp_path / "out"), ["id"], None, single_file
        )
    assert (tmp_path / "out").read_text() == "mine"


@pytest.mark.parametrize("task_rows", [1000, 2])
def test_writes_one_line_per_itemset_size(spark, tmp_path, task_rows):
    itemsets = [[10], [2], [1], [2, 10], [1, 10], [1, 2], [1, 2, 10]]
    df = spark.createDataFrame([(items,) for items in itemsets], "items array<long>")
    with configured(spark, {TASK_ROWS.key: task_rows}):
        reports.write_itemsets(df, str(tmp_path / "out"), blank_lines=True)
    expected = "(1), (2), (10)\n\n(1, 2), (1, 10), (2, 10)\n\n(1, 2, 10)\n\n"
    assert read_output_text(tmp_path / "out") == expected


@pytest.mark.parametrize("single_file", [False, True])
def test_writes_one_line_per_community_of_any_size(
    spark, tmp_path, any_limits, single_file
):
    groups = [[0], list(range(2, 130, 2)), [3, 11], [9], list(range(21, 71, 2))]
    members = [(vertex, group[0]) for group in groups for vertex in group]
    membership = spark.createDataFrame(members[::-1], "vertex long, community_id long")
    reports.write_communities(membership, str(tmp_path / "out"), ", ", single_file)
    assert read_output_text(tmp_path / "out") == "".join(
        f"{group}\n" for group in groups
    )


@pytest.mark.parametrize(
    "options, values",
    [
        ({}, ["4.99999999999999", "12345678.96"]),
        ({"decimals": 1}, ["5.0", "12345678.9"]),
        ({"decimals": 1, "rounding": "half_up"}, ["5.0", "12345679.0"]),
    ],
)
def test_betweenness_output_format(spark, tmp_path, options, values):
    scores = [(1, 10, 12345678.96), (1, 2, 4.99999999999999)]
    df = spark.createDataFrame(scores, "src long, dst long, betweenness double")
    reports.write_betweenness(df, str(tmp_path / "out"), **options)
    assert (
        read_output_text(tmp_path / "out") == f"(1,2,{values[0]})\n(1,10,{values[1]})\n"
    )
