"""Test that every query returns one row per document on edge-case corpora. All text is synthetic."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortframe.llm import queries
from tests.llm.corpora import COLLIDING_COLUMNS, DOCUMENTS_SCHEMA

QUERIES = (
    "license_scan quality_verdicts benchmark_contamination simhash_groups quality_grades source_mix repeated_passages "
    "backoff_scores document_languages secret_findings toxicity_scores"
).split()
CORPORA = {
    "empty": [],
    "blank": [None, "", " \n"],
    "monotonous": [
        "x" * 2_000_000,
        "0123456789abcdef " * 30_000,
        *["All rights reserved.\n" * 15_000] * 2,
    ],
}


def write(directory, name, rows, schema):
    """Write a Parquet table, adding a placeholder column for each colliding name not already in its schema."""
    table = pa.Table.from_pylist(rows, pa.schema(schema))
    for column in sorted(
        {*COLLIDING_COLUMNS, "text", "lang", "item_id"} - set(table.column_names)
    ):
        table = table.append_column(column, pa.array(["mine"] * len(rows), pa.string()))
    pq.write_table(table, directory / f"{name}.parquet")


@pytest.fixture(scope="module", params=CORPORA)
def results(request, spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp(request.param)
    docs = list(enumerate(CORPORA[request.param], start=-1))
    write(
        directory,
        "documents",
        [{"doc_id": doc_id, "text": text, "lang": "en"} for doc_id, text in docs],
        DOCUMENTS_SCHEMA,
    )
    labels = [
        {"doc_id": doc_id, "quality": doc_id % 2, "toxic": 0} for doc_id, _ in docs
    ]
    write(
        directory,
        "labels",
        labels,
        dict.fromkeys(("doc_id", "quality", "toxic"), pa.int64()),
    )
    items = [{"item_id": doc_id, "text": text} for doc_id, text in docs]
    write(directory, "benchmark", items, {"item_id": pa.int64(), "text": pa.string()})
    with ThreadPoolExecutor(5) as pool:
        futures = {
            name: pool.submit(
                lambda query: query(spark, str(directory)).collect(),
                getattr(queries, name),
            )
            for name in QUERIES
        }
    return [doc_id for doc_id, _ in docs], futures


@pytest.mark.parametrize("name", QUERIES)
def test_returns_one_row_per_document(results, name):
    doc_ids, futures = results
    assert sorted(row["doc_id"] for row in futures[name].result()) == doc_ids
