"""Tests for reading raw text files. All lines are synthetic and many are deliberately malformed."""

import random
import re

import pytest
from pyspark.sql import functions as F

from reelmine.sources import formats
from reelmine.sources.lines import (
    MalformedInputError,
    SinglePassParsedFile,
    classify_lines,
    parse_lines,
    read_lines,
    read_rows,
)
from tests.helpers import configured, rows, write_file

CASES = {
    "ratings": (
        formats.RATINGS_DAT,
        {
            "1::2::3::978300760": (1, 2, 3.0),
            " 007 :: 0 :: -4.50 ": (7, 0, -4.5),
            "999999999999999999::2::3::::x": (999999999999999999, 2, 3.0),
            "": "empty",
            "  ": "malformed",
            "1::2": "malformed",
            "1:::2::3": "malformed",
            "1::2::NaN": "malformed",
            "1::2::3.": "malformed",
            "1::2::3 ": "malformed",
            "\t1::2::3": "malformed",
            "１::2::3": "malformed",
            '"1"::2::3': "malformed",
            "1000000000000000000::2::3": "malformed",
            "userId::movieId::rating": "malformed",
        },
    ),
    "movies": (
        formats.MOVIES_DAT,
        {
            '1::"Été", a: b (1999)::Drama|War ': (
                1,
                '"Été", a: b (1999)',
                "Drama|War ",
            ),
            "2::::Drama::more": (2, "", "Drama"),
            "3::Title:::Drama": (3, "Title", ":Drama"),
            "4::Title::": "malformed",
        },
    ),
    "test pairs": (
        formats.PAIRS_CSV,
        {
            "1,2": (1, 2),
            "1,2,userid": (1, 2),
            "userId,movieId": "header",
            "x USERID": "header",
            "uſerİd,movieId": "malformed",
            "1;2": "malformed",
        },
    ),
    "points": (
        formats.points_format(2),
        {"1.5, 02, a ": (1.5, 2.0, " a "), "1,2,": "malformed", "1,2,a,": "malformed"},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_classify_lines_returns_status_and_values(spark, name):
    line_format, cases = CASES[name]
    lines = spark.createDataFrame([(line,) for line in cases], "line string")
    actual = {
        line: tuple(values) if status == "ok" else status
        for line, status, *values in classify_lines(lines, line_format).collect()
    }
    assert actual == cases


def _reference_parse_line(line, line_format):
    """Split a line on every separator and return its parsed values, or None if it is malformed."""
    parts = line.split(line_format.separator)
    types = list(line_format.fields.values())
    if (
        len(parts) < len(types)
        or len(parts) > len(types)
        and not line_format.allows_more_fields
    ):
        return None
    patterns = {formats.TEXT: ".+", formats.OPTIONAL_TEXT: ".*"}
    if not all(
        re.fullmatch(patterns.get(t, t.pattern), part) for t, part in zip(types, parts)
    ):
        return None
    converters = {"long": int, "double": float, "string": str}
    return tuple(
        converters[field_type.sql_type](part) for field_type, part in zip(types, parts)
    )


@pytest.mark.parametrize("name", CASES)
def test_random_lines_match_reference_parser(spark, name):
    rng = random.Random(1)
    line_format = CASES[name][0]
    tokens = [line_format.separator, "1", "07"] * 5 + [
        ":",
        ",",
        " ",
        ".5",
        "-",
        "a",
        "\u2028",
    ]
    texts = {"".join(rng.choices(tokens, k=rng.randint(3, 9))) for _ in range(20_000)}
    texts.add(line_format.separator.join(["1", "2", "a\U0001f3ac" * 50_000]))
    lines = spark.createDataFrame([(text,) for text in texts], "line string")
    valid_rows = classify_lines(lines, line_format).where("status = 'ok'").collect()
    expected = {
        text: values
        for text in texts
        if (values := _reference_parse_line(text, line_format))
    }
    assert {line: tuple(values) for line, _, *values in valid_rows} == expected


def test_lines_are_numbered_in_order_across_splits_and_files(spark, tmp_path):
    first = [f"a{i}" for i in range(40)] + [""]
    second = [f"b{i}" for i in range(500)]
    write_file(tmp_path, "1.txt", first)
    write_file(tmp_path, "2.txt", second)
    small_splits = {
        "spark.sql.files.maxPartitionBytes": 200,
        "spark.sql.files.openCostInBytes": 0,
    }
    with configured(spark, small_splits):
        assert rows(read_lines(spark, str(tmp_path))) == list(
            enumerate(first + second, 1)
        )


def test_reads_latin1_encoding_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "movies.dat").write_bytes("1::Amélie::Comedy\r\n".encode("latin-1"))
    movies = read_rows(spark, str(tmp_path), formats.MOVIES_DAT, encoding="ISO-8859-1")
    assert rows(movies) == [(1, 1, "Amélie", "Comedy")]


@pytest.mark.parametrize(
    "action, n_scans",
    [
        (lambda pairs: pairs.groupBy("user_id").count().collect(), 1),
        # Range-partition sampling runs every task twice, as losing an executor would.
        (lambda pairs: pairs.repartitionByRange(2, "user_id").collect(), 3),
        (lambda pairs: [], 1),
    ],
    ids=["read once", "tasks run twice", "never read"],
)
def test_single_pass_line_counts_are_exact(spark, action, n_scans):
    texts = ["userId,movieId", "1,2", "", "1,x", "?"] * 4
    n_read = spark.sparkContext.accumulator(0)
    line_udf = F.udf(
        lambda line_id: n_read.add(1) or texts[line_id]
    ).asNondeterministic()
    lines = spark.range(len(texts), numPartitions=3).toDF("line_id")
    parsed = SinglePassParsedFile(
        lines.withColumn("line", line_udf("line_id")), formats.PAIRS_CSV
    )
    counts = parsed.count_lines(was_read=bool(action(parsed.rows)))
    assert counts == {"ok": 4, "empty": 4, "header": 4, "malformed": 8}
    assert n_read.value == n_scans * len(texts)


def test_strict_mode_reports_first_malformed_line(spark, tmp_path):
    path = write_file(tmp_path, "t.csv", ["userId,movieId", "1,2", "", "1,x", "?"])
    lines = read_lines(spark, path)
    counts = parse_lines(lines, formats.PAIRS_CSV).counts
    assert counts == {"ok": 1, "empty": 1, "header": 1, "malformed": 2}
    with pytest.raises(MalformedInputError, match="2 malformed.*line 4: '1,x'"):
        parse_lines(lines, formats.PAIRS_CSV, strict=True)
    assert (
        parse_lines(
            lines.where("line_id < 4"), formats.PAIRS_CSV, strict=True
        ).rows.count()
        == 1
    )
