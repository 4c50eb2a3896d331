"""Small test corpora. All texts, names, numbers and secrets here are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.session import create_local_dataframe

SYLLABLES = {
    "north": "sk ja fjo rd ve bjø nn ha kk ly".split(),
    "south": "ma ri lo ción ta que pe ña di su".split(),
    "east": "ко ва ли ну щи де ро зя".split(),
}

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "score kept rejected rank bucket group shard set_id n_words start document attempts text_hash _0".split()


def generate_text(seed: int, n_words: int, lang: str = "north") -> str:
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build ``doc_id, text, lang`` rows with nulls, blank and very long texts, and duplicate texts, rows and IDs."""
    passage = generate_text(1, 60)
    return [
        (1, None, "north"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "south"),
        (4, "One", "north"),
        (5, "oNE ", None),
        (6, "12 + 34 = 46 \U0001f600 \x00", "north"),
        (7, f"Über all, {passage}\n\nsame line\nsame line\n", "north"),
        (8, f"{generate_text(2, 30_000)} {passage} {'x' * 100_000}", "north"),
        (9, "again " * 90, "south"),
        (10, generate_text(3, 70, "south"), "south"),
        (10, generate_text(3, 70, "south"), "south"),
        (11, "a lesser text", "north"),
        (11, generate_text(4, 70, "east"), "east"),
        (None, generate_text(5, 70), "north"),
        (-(2**63), passage, "north"),
        (2**63 - 1, passage, "north"),
    ]


def make_docs_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``doc_id, text[, lang]`` rows, adding columns whose names collide with the operators'."""
    padded_rows = [(*row, None)[:3] for row in rows]
    docs = create_local_dataframe(
        spark, padded_rows, "doc_id bigint, text string, lang string"
    ).coalesce(2)
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def texts_by_id(rows: Iterable[Sequence]) -> dict[int, str]:
    """Map each non-null ID, in sorted order, to its lexicographically greatest text, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None)
    )


def split_words(
    text: str | None, lower: bool = False, pattern: bytes = rb"[^\x20\x09-\x0D]+"
) -> list[bytes]:
    data = (text or "").encode()
    return re.findall(pattern, data.lower() if lower else data)


def runs_of(words: Sequence, length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
