"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMA = "doc_id long, text string"

ENGLISH_SYLLABLES = ("th", "e", "an", "ing", "er", "ou", "st", "ly", "tion", "wh")
GERMAN_SYLLABLES = ("sch", "ei", "ung", "ü", "ß", "ch", "keit", "ge", "ä", "pf")
RUSSIAN_SYLLABLES = ("ко", "на", "ст", "ов", "и", "ть", "ра", "ы", "ще", "по")

# Synthetic edge cases, including null, empty, whitespace-only, non-ASCII and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "a",
    "é",
    "\x00",
    "😀 😀",
    "a b c",
    "x" * 3000,
    "one\n\n\ntwo\n",
]

# Column names that collide with the operators' internal columns or require quoting.
EDGE_CASE_COLUMN_NAMES = [
    "id",
    "row",
    "rest",
    "count",
    "found",
    "fields",
    "place",
    "key",
    "spans",
    "value",
    "a.b",
    "c `d",
]


def generate_words(
    rng: random.Random, count: int, syllables: tuple[str, ...] = ENGLISH_SYLLABLES
) -> str:
    """Generate ``count`` random words separated by single spaces."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)
    )


def generate_sentences(
    rng: random.Random, num_lines: int, syllables: tuple[str, ...] = ENGLISH_SYLLABLES
) -> str:
    """Generate well-formed text with one sentence per line."""
    return "\n".join(
        f"{generate_words(rng, rng.randint(8, 40), syllables).capitalize()}."
        for _ in range(num_lines)
    )


def generate_low_quality_text(rng: random.Random, num_lines: int) -> str:
    """Generate lines corrupted by one of three randomly chosen transformations."""
    corrupt_line = rng.choice(
        [
            lambda line: line.replace(" ", "### "),
            lambda line: line.upper().replace(" ", "!! "),
            lambda line: " ".join([line.split()[1]] * 40),
        ]
    )
    return "\n".join(map(corrupt_line, generate_sentences(rng, num_lines).split("\n")))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with words replaced at random positions."""
    words = text.split(" ")
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = generate_words(rng, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, texts: list[str | None] | dict[int, str | None]
) -> DataFrame:
    """Create a three-partition DataFrame of texts, using list indices or dict keys as ``doc_id``."""
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    return table(spark, rows, SCHEMA).repartition(3, "doc_id")


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not start a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that the key is unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
