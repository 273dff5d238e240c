"""Build a training mix from the ``documents`` table: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All columns pass through
regardless of name, and any of them may be null. Texts are never truncated, and empty input produces empty output.
The three filter stages drop rows with a null id and deduplicate by id, keeping the row with the smallest text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.llm.decontamination import find_contamination
from cohortframe.llm.documents import deduplicate_by_id, exclude_documents, word_count
from cohortframe.llm.mixing import build_mixed_corpus
from cohortframe.llm.quality_rules import apply_quality_rules
from cohortframe.llm.queries import build_production_mix, read_documents
from cohortframe.llm.secret_scan import redact_secrets, train_secret_tagger
from cohortframe.llm.simhash import near_duplicate_groups
from cohortframe.scaling.scratch import temporary_tables
from cohortframe.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        apply_quality_rules(docs, read_table(spark, sf_dir, "labels")).where(
            ~F.col("kept")
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of SimHash near-duplicates.

    Null and empty texts all have fingerprint 0, so one of them is kept.
    """
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        near_duplicate_groups(docs, shingle_words=3, max_distance=3).where(
            "doc_id != component_id"
        ),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null and empty texts are kept."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")).where(
            "contaminated"
        ),
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and recompute ``n_chars``. No rows are dropped."""
    return redact_secrets(docs, train_secret_tagger(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times according to the mix, numbering the copies in ``copy_no``.

    A null source is treated as its own source. Texts without words are never sampled, and duplicate rows are sampled
    identically. If the input already has a ``copy_no`` column, it is preserved and the new one is named ``copy_no_``.
    """
    return build_mixed_corpus(
        docs, lambda df: build_production_mix(df, word_count(F.col("text")))
    )


STAGES = [
    ("quality_rules", keep_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact),
    ("mix_sources", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each stage's output as Parquet for the next one to read."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with temporary_tables() as persist_output:
            docs = persist_output(stage(spark, docs, sf_dir))
    return docs
