"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Tokenizer regression cases: null, empty, blank, one word, unusual whitespace, multibyte and case-folding characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "Solo",
    "a b c\x1cd\x85e \x00 f",
    "İstanbul ẞ ÉTÉ K 😀 漢字",
    "?! 12",
]

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "words key rank size count row spans start end kept draw copies fingerprint component_id n_words stratum group "
    "block score grade quality a.b target copy_no document depth content"
).split()


def generate_words(
    rng: Random,
    n_words: int,
    syllables: Sequence[str] = tuple("ka lo mi ne su ta ri vo pe du".split()),
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(rng: Random, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: pa.Schema | dict,
    n_partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame from rows, padding short rows with nulls."""
    schema = pa.schema(schema)
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.repartition(n_partitions)


def documents(
    spark: SparkSession, texts: Iterable[str | None], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), DOCUMENTS_SCHEMA, n_partitions)


def add_colliding_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("mine")))


def make_edge_case_id_docs(spark: SparkSession, text: str) -> DataFrame:
    """Create documents with a null ID, a duplicate row (ID 1) and an ID shared with a text that sorts later (ID 2)."""
    return add_colliding_columns(
        table(
            spark,
            [(None, text), (1, text), (1, text), (2, text), (2, "~ other")],
            DOCUMENTS_SCHEMA,
        )
    )


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(
        df.collect(), key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0)
    )
