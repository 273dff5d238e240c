"""Test the pipeline on a corpus with one injected case per stage. The credential in the corpus is fake."""

from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cohortframe.scaling.scratch import materialize
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    table,
    add_colliding_columns,
)

RANDOM = Random(20)
QUESTION = generate_text(RANDOM, 20)
LONG_TEXT = generate_text(RANDOM, 30_000)
CLEAN_TEXTS = [*(generate_text(RANDOM, 60) for _ in range(19)), LONG_TEXT]
INJECTED_TEXTS = {
    100: "spam and eggs " * 30,
    101: CLEAN_TEXTS[0].upper(),
    102: LONG_TEXT + " extra",
    103: f"{generate_text(RANDOM, 100)} {QUESTION}",
    104: f"{generate_text(RANDOM, 500)} {QUESTION}",
    105: f'{generate_text(RANDOM, 50)} api_key = "k3yM4deUpForT3st"',
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Create a data directory with one benchmark item and empty documents and labels tables."""
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(DOCUMENTS_SCHEMA.empty_table(), path / "documents.parquet")
    pq.write_table(
        pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}).empty_table(),
        path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), path / "benchmark.parquet"
    )
    return str(path)


@pytest.fixture(scope="module")
def docs(spark):
    texts = [
        *enumerate(CLEAN_TEXTS),
        *INJECTED_TEXTS.items(),
        *enumerate(EDGE_CASE_TEXTS, start=200),
        (3, CLEAN_TEXTS[3]),
        (None, CLEAN_TEXTS[4]),
    ]
    return add_colliding_columns(
        table(
            spark,
            [
                (doc_id, text, None, ("a", None)[(doc_id or 0) % 2])
                for doc_id, text in texts
            ],
            DOCUMENTS_SCHEMA,
        )
    )


def test_each_stage_processes_previous_stage_output(spark, folder, docs):
    df, stage_outputs = docs, []
    for _, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, folder))
        stage_outputs.append(collect_sorted_by_id(df))
    *filtered, redacted, mixed = stage_outputs
    retained_ids_by_stage = [[101, 102, 103, 104, 105], [103, 104, 105], [104, 105]]
    assert [[row["doc_id"] for row in rows] for rows in filtered] == [
        [*range(20), *injected_ids] for injected_ids in retained_ids_by_stage
    ]
    assert all(list(rows[0].asDict()) == docs.columns for rows in (*filtered, redacted))
    expected_texts = [
        *CLEAN_TEXTS,
        INJECTED_TEXTS[104],
        INJECTED_TEXTS[105].replace("k3yM4deUpForT3st", "[REDACTED]"),
    ]
    assert [(row["text"], row["n_chars"]) for row in redacted] == [
        (text, len(text)) for text in expected_texts
    ]
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert all(
        copy_counts[row["doc_id"]] in ((2,) if row["source"] else (1, 2))
        for row in redacted
    )
    assert list(mixed[0].asDict()) == [*docs.columns, "copy_no_"]
    assert {row[name] for row in mixed for name in COLLIDING_COLUMNS} == {"mine"}


@pytest.mark.parametrize(
    ("number", "dropped"), [(1, {201, 202}), (2, set()), (3, set())]
)
def test_intermediate_stages_handle_edge_case_rows(
    spark, folder, docs, number, dropped
):
    result = corpus_pipeline.STAGES[number][1](spark, docs, folder)
    assert {row["doc_id"] for row in result.where("doc_id >= 200").collect()} == set(
        range(200, 207)
    ) - dropped


def test_mix_drops_only_blank_texts_from_fully_sampled_source(spark, folder, docs):
    result = corpus_pipeline.mix(spark, docs.fillna("a", "source"), folder)
    assert {row["doc_id"] for row in docs.collect()} - {
        row["doc_id"] for row in result.collect()
    } == {200, 201, 202}


def test_empty_corpus_returns_empty_mix(spark, folder):
    mixed_df = corpus_pipeline.run(spark, folder)
    assert (mixed_df.count(), mixed_df.columns) == (
        0,
        [*DOCUMENTS_SCHEMA.names, "copy_no"],
    )
