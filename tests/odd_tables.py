"""Small synthetic test tables covering edge cases and malformed rows."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmine.sources.tables import SCHEMAS

MALFORMED_LINES = [
    "",
    " ",
    "7",
    "7;8;3",
    "x::8::3",
    "7,８,3",
    '"7",8,3',
    "userId,movieId",
]
MALFORMED_LINES.append("9" * 19 + ",1,1")
EDGE_CASE_STRINGS = [
    "",
    None,
    " ",
    "é",
    "é",
    "Drama|War",
    "War|Drama",
    "\U0001f3ac",
    "～",
]


def _make_rating_rows(rng, users, movies):
    """Generate skewed ratings with nulls and duplicates.

    User 0 has a third of the rows, drawn from all movies. Two movies are rated by most users.
    """
    start = datetime(2023, 4, 30, 23, tzinfo=timezone.utc)
    pairs = [
        (user, movie)
        for u, user in enumerate(users)
        for m, movie in enumerate(movies)
        if rng.random() < (0.7 if m < 2 else 0.6 if m % 3 == u % 3 else 0.01)
    ]
    pairs += [(0, rng.choice(movies)) for _ in range(len(pairs) // 2)]
    pairs += [(900, 900), (901, 900)]
    rng.shuffle(pairs)
    rows = []
    for row_id, pair in enumerate(pairs):
        values = (
            *pair,
            rng.randint(1, 10) / 2,
            start + timedelta(days=rng.randint(0, 90)),
        )
        rows.append(
            (row_id, *(None if rng.random() < 0.02 else value for value in values))
        )
    return rows + rows[::20]


def _make_specimen_rows(rng):
    vectors = [[rng.randint(0, 6) / 2 for _ in range(4)] for _ in range(60)] + [
        [2.0] * 4
    ] * 30
    vectors += [None, [], [1.0] * 3, [1.0] * 5, [1.0, None, 1.0, 1.0]]
    vectors += [[float("nan")] * 4, [float("inf")] * 4]
    return [
        (
            index - 3,
            rng.choice([None, 0, 0, 0, -1, 2**40, index]),
            vector,
            rng.choice(EDGE_CASE_STRINGS),
        )
        for index, vector in enumerate(vectors)
    ]


def _make_line_rows(files):
    lines = [
        (name, line)
        for name, content in files.items()
        for line in [*content, *MALFORMED_LINES]
    ]
    return [(line_no, *line) for line_no, line in enumerate(lines)]


def make_edge_case_tables():
    """Return the edge-case dataset as ``{table_name: rows}``."""
    rng = random.Random(11)
    users = [0, -5, 2**40, *range(1, 70)]
    movies = [2**33, 0, -9, *range(1, 62)]
    ratings = _make_rating_rows(rng, users, movies)
    test_pairs = [row[1:3] for row in ratings[::9]] + [
        (900, 900),
        (901, 1),
        (1, 999),
        (999, 1),
    ] * 2
    genders = ["M", "F"] * 6 + ["f", "F ", "", None]
    specimens = _make_specimen_rows(rng)
    return {
        "ratings": ratings,
        "viewers": [
            (
                user,
                rng.choice(genders),
                rng.choice([None, 0, 18]),
                1,
                rng.choice(EDGE_CASE_STRINGS),
            )
            for user in users[:-4]
        ],
        "movies": [(m, None, rng.choice(EDGE_CASE_STRINGS)) for m in movies[:-4]],
        "test_pairs": test_pairs,
        "bundles": [
            (rng.choice([0, b % 40, b % 40]), rng.choice([None, 999, *movies[:9]]))
            for b in range(150)
        ],
        "specimens": specimens,
        "embeddings": [(row[0], row[2], rng.choice([None, 0, 1])) for row in specimens],
        "dat_lines": _make_line_rows(
            {
                "ratings.dat": [f"{u}:: 0{m}::{r}" for _, u, m, r, _ in ratings],
                "users.dat": [
                    f"{u}::{rng.choice(genders) or ''}::1" for u in users + users[:9]
                ],
                "movies.dat": [
                    f'{m}::"A: b", c::{rng.choice(EDGE_CASE_STRINGS) or ""}'
                    for m in movies + movies[:9]
                ],
                "ratings.csv": ["1,1,1"],
            }
        ),
        "csv_lines": _make_line_rows(
            {
                "ratings.csv": [f"{u} ,{m},{r},0" for _, u, m, r, _ in ratings],
                "testing.csv": [f"{u},{m}" for u, m in test_pairs],
            }
        ),
        "basket_lines": list(
            enumerate(
                [f"{rng.randint(0, 9)},{i // 3}" for i in range(600)] + MALFORMED_LINES
            )
        ),
        "point_lines": [
            (point_id, ",".join(map(str, [*(features or []), label or ""])))
            for point_id, _, features, label in specimens
        ],
    }


def write_tables(output_dir, tables):
    """Write every table to ``output_dir`` as Parquet; those not in ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return output_dir
