"""Small synthetic corpora and shared helpers for the LLM tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Null, empty and blank texts, null and duplicate IDs, a duplicate row, and non-BMP characters.
EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\r\n\x0b\x0c "),
    (None, "a row without an id"),
    (None, None),
    (9003, "one id"),
    (9003, "with two texts"),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9005, "Éé İ ß 😀 non breaking \x00 end"),
]


def generate_random_text(rng: random.Random, num_words: int) -> str:
    """Generate pseudo-words from a vocabulary large enough to avoid accidental near-duplicate texts."""
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_random_text(rng, 1)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return frame(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spans_to_tuples(spans: Iterable[dict]) -> list[tuple[int, int]]:
    return [(span["start"], span["end"]) for span in spans]


def runs(flags: Sequence[bool]) -> list[tuple[int, int]]:
    """Return the half-open (start, end) range of each maximal run of true values."""
    boundaries = [
        i
        for i, (previous, current) in enumerate(zip([False, *flags], [*flags, False]))
        if previous != current
    ]
    return list(zip(boundaries[0::2], boundaries[1::2]))
