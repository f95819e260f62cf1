"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.session import create_small_dataframe

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "_work",
    "document",
    "digest",
    "count",
    "line",
    "row",
    "key",
    "cell",
    "node",
    "start",
    "kept",
    "Removed",
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ne",
    "ßu",
    "ré",
    "to",
    "Va",
    "xi",
    "zo",
    "ña",
    "pe",
    "qu",
    "sh",
    "dy",
    "文",
)
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def to_ascii_lowercase(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    columns = create_small_dataframe(spark, [], schema).columns
    return create_small_dataframe(
        spark, (dict(zip(columns, row)) for row in rows), schema
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_edge_case_documents(
    first_id: int = 9000,
) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, blank and very long texts, a duplicate row, a null ID and an ID with two texts."""
    texts = [
        None,
        "",
        " \t\r\n\n",
        "x",
        "É\u00a0é\u2003\x1f😀\x00",
        generate_text(901, 120_000),
        generate_text(902, 70),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (None, generate_text(903, 70)),
        (first_id + 6, generate_text(904, 70)),
    ]


def to_sorted_tuples(rows: Iterable) -> list:
    return sorted((tuple(row) for row in rows), key=repr)
