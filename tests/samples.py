"""Test data and helpers. All ratings, titles and malformed lines are synthetic."""

import math
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from halfstar.session import create_local_dataframe
from halfstar.sources.dataset import CATALOGUE_SCHEMA, RATING_SCHEMA, SCHEMAS

ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}

DAY = 86_400
END_OF_1999 = 946_684_799
START_OF_2000 = 946_684_800
START_OF_2001 = 978_307_200
START_OF_2022 = 1_640_995_200

# A training set small enough to compute its biases by hand as exact fractions.
TINY_CATALOGUE = [
    (10, "Alpha", "Comedy"),
    (20, "Beta, The", "Comedy"),
    (30, "Gamma: Part 2", "Comedy|Drama"),
]
TINY_TRAIN = [
    (1, 10, 5.0, END_OF_1999),
    (1, 20, 4.0, START_OF_2000),
    (2, 10, 4.0, START_OF_2000),
    (2, 30, 2.0, START_OF_2000),
    (3, 10, 3.0, START_OF_2000),
    (3, 20, 1.0, START_OF_2001),
    (4, 20, 4.0, START_OF_2000),
    (4, 30, 5.0, START_OF_2001),
]
TINY_TEST = [
    (1, 30, 4.5, START_OF_2001),
    (2, 20, 3.0, END_OF_1999),
    (3, 30, 0.5, START_OF_2000),
    (4, 10, 5.0, START_OF_2000),
]

INVALID_RATINGS = [
    (None, 1, 3.0, START_OF_2000),
    (1, None, 3.0, START_OF_2000),
    (1, 1, None, START_OF_2000),
    (1, 1, 3.0, None),
    (None, None, None, None),
    *[
        (2, 2, rating, START_OF_2000)
        for rating in (math.nan, math.inf, 0.0, -1.0, 0.49, 5.5)
    ],
    *[
        (3, 999, 4.0, ts)
        for ts in (0, -1, 2**31, START_OF_2000 * 1000, 2**63 - 1, -(2**63))
    ],
]

EDGE_CASE_RATING_LINES = [
    "",
    "user::item::rating::ts",
    "1::2::3",
    "1::2::3::4::5",
    "1,2,3,4",
    "::::::",
    " 1 :: 2 :: 3.5 :: 946684800 ",
    "001::002::04.50::0946684800",
    '"1"::2::3::946684800',
    "1:::2::3::946684800",
    "+1::2::3::946684800",
    "1\t::2::3::946684800",
    "1234567890123456789::2::3::946684800",
    "-123456789012345678::2::3::946684800",
    *[
        f"1::2::{rating}::946684800"
        for rating in ("NaN", "NA", "3,5", ".5", "3.", "1e0", "４", "5.01", "0", "")
    ],
    *[
        f"1::2::3::{ts}"
        for ts in ("0", "2147483647", "2147483648", "2015-06-31", "5.0", "7 ")
    ],
]
EDGE_CASE_CATALOGUE_LINES = [
    "",
    "id::title::genres",
    '901::"Unclosed, quote::Drama',
    "902::a::b::c",
    "903::a:::b",
    "904::short",
    "905",
    " 906 :: padded :: Drama ",
    "007::Same id by value::Spy",
    "908::Twice::Spy",
    "908::Twice::Spy",
    "::No id::Drama",
]

EDGE_CASE_GENRES = [
    "Comedy",
    "Comedy|Drama",
    "Drama|Comedy",
    "comedy",
    "Drama ",
    "Spy||Spy|",
    "Féerie",
    "",
    "0",
    None,
]
EDGE_CASE_TITLES = [
    None,
    "",
    " padded ",
    '"quoted", \\',
    "a::b",
    "Ｚ",
    "\U0001f39e",
    "é",
]


def make_ratings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_dataframe(spark, rows, RATING_SCHEMA)


def make_catalogue_df(
    spark: SparkSession, rows: Iterable[Sequence] = TINY_CATALOGUE
) -> DataFrame:
    return create_local_dataframe(spark, rows, CATALOGUE_SCHEMA)


def write_parquet(path: Path, rows: Iterable[Sequence], schema: str) -> None:
    fields = [
        (name, ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(","))
    ]
    records = [dict(zip(dict(fields), row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(fields)), path)


def write_lines(path: Path, lines: Iterable[str]) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return path


def write_dataset(dataset_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each dataset table as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(dataset_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(dataset_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build a small dataset with data quality issues and skew: a third of its ratings are duplicates of one row."""
    rng = random.Random(7)
    user_ids = [*range(1, 60), -5, 0, 2**62]
    catalogue_item_ids = [*range(1, 140), -7, 0, 2**40]
    rated_item_ids = [*catalogue_item_ids[10:], 500, 501]
    rating_values = [0.5, 1.0, 2.0, 2.5, 3.0, 3.0, 3.25, 3.5, 4.0, 4.0, 4.5, 5.0]
    boundary_timestamps = [1, END_OF_1999, START_OF_2000, 2**31 - 1]

    def generate_ratings(n: int, extra_ids: Sequence[int] = ()) -> list[tuple]:
        rows = [
            (
                rng.choice([*user_ids, *extra_ids, *[1] * 30]),
                rng.choice([*rated_item_ids, *extra_ids]),
                rng.choice(rating_values),
                (
                    rng.choice(boundary_timestamps)
                    if rng.random() < 0.02
                    else START_OF_2022 - rng.randrange(4 * 365 * DAY)
                ),
            )
            for _ in range(n)
        ]
        singleton_rows = [
            (
                rng.randrange(10**6, 10**7),
                rng.randrange(10**6, 10**7),
                3.0,
                START_OF_2001,
            )
            for _ in range(12)
        ]
        rows += (
            singleton_rows
            + [(1, 20, 4.0, START_OF_2022 - 1)] * (n // 2)
            + INVALID_RATINGS * 2
        )
        rng.shuffle(rows)
        return rows

    movies = [
        (
            item,
            rng.choice(EDGE_CASE_TITLES),
            rng.choice(EDGE_CASE_GENRES) if item % 3 == 0 else "Drama",
        )
        for item in catalogue_item_ids
    ]
    delays = [-DAY, 0, 60, 7 * DAY, 7 * DAY + 1, 400 * DAY]
    feed_rows = [
        (*row, (row[3] or 0) % 2**32 + rng.choice(delays))
        for row in generate_ratings(300, [700, 701, 3])
    ]
    request_rows = generate_ratings(100, [800, 4])
    return {
        "ratings": generate_ratings(2400),
        "test_ratings": generate_ratings(500, [600, 601, 2])
        + [(None, 77, math.nan, None)] * 2,
        "validation_ratings": generate_ratings(300, [650, 5]),
        "movies": movies,
        "rating_feed": feed_rows,
        "score_requests": [
            (request_id, user, item, ts)
            for request_id, (user, item, _, ts) in enumerate(request_rows)
        ],
        "rating_lines": [
            (line, rng.choice(["drop_1", "007", "a b/c=d", ""]))
            for line in [
                "::".join(map(str, row)) for row in generate_ratings(1800, [7])
            ]
            + EDGE_CASE_RATING_LINES * 2
        ],
        "daily_lines": [
            *[("1::2::3::9", f"day {day}") for day in range(7) for _ in range(40)],
            *[
                ("1,2,3,9", f"day {day}")
                for day, n_malformed in enumerate([2, 1, 4, 9, 0, 6, 30])
                for _ in range(n_malformed)
            ],
            *[
                (line, delivery)
                for line in EDGE_CASE_RATING_LINES
                for delivery in ("\uff3a", "\U0001f39e")
            ],
        ],
        "movie_lines": [
            (line,)
            for line in ["::".join(map(str, row)) for row in movies]
            + EDGE_CASE_CATALOGUE_LINES
        ],
    }
