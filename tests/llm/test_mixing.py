from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortframe.llm.documents import deterministic_uniform, word_count
from cohortframe.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from tests.llm.corpora import (
    make_edge_case_id_docs,
    collect_sorted_by_id,
    documents,
    table,
)

SIZED_DOCS_SCHEMA = {"doc_id": pa.int64(), "source": pa.string(), "n": pa.int64()}
WEIGHTS_SCHEMA = {"source": pa.string(), "weight": pa.float64()}


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    names = ["", "B", "a", "src10", "src2", "～", "😀", None]
    sources_df = table(
        spark, [(0, name) for name in names[::-1] * 2], SIZED_DOCS_SCHEMA
    )
    assert dict(assign_cyclic_weights(sources_df, (3, 1, 2)).collect()) == dict(
        zip(names, (3, 1, 2) * 3)
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # With a budget of 1,500, source a hits its cap immediately; b does so only after receiving part of a's excess.
    docs_df = table(
        spark,
        [
            (1, "a", 50),
            (2, "b", 250),
            (3, None, 600),
            (4, "unweighted", 100),
            (5, "empty", None),
        ],
        SIZED_DOCS_SCHEMA,
    )
    weights_df = table(
        spark,
        [("a", 3), ("b", 2), (None, 2), ("empty", 1), ("absent", 9)],
        WEIGHTS_SCHEMA,
    )
    mixed_rows = collect_sorted_by_id(
        mix_sources(docs_df, weights_df, F.col("n"), total_ratio=1.5)
    )
    assert [(row["target"], row["copies"]) for row in mixed_rows] == [
        (100, 2),
        (500, 2),
        (900, 2),
        (0, 0),
        (0, 0),
    ]


@pytest.fixture(scope="module")
def skewed(spark):
    rng = Random(11)
    sources = rng.choices(["hot", "mid", "small", None], [60, 30, 1, 9], k=6000)
    rows = [
        (doc_id, source, int(rng.lognormvariate(4, 1.3)))
        for doc_id, source in enumerate(sources)
    ]
    weights_df = table(
        spark, [("hot", 20), ("mid", 45), ("small", 0.5), (None, 12)], WEIGHTS_SCHEMA
    )
    return lambda n_partitions, **kwargs: mix_sources(
        table(spark, rows, SIZED_DOCS_SCHEMA, n_partitions),
        weights_df,
        F.col("n"),
        0.8,
        **kwargs
    )


def test_sample_matches_full_sort_by_pareto_rank(skewed):
    rows_by_source = defaultdict(list)
    for row in (
        skewed(3, preference=F.col("n"))
        .withColumn("draw", deterministic_uniform(F.lit(0), F.col("doc_id")))
        .collect()
    ):
        rows_by_source[row["source"]].append(row)
    for rows in rows_by_source.values():
        full_copies, remaining_budget = divmod(
            rows[0]["target"], rows[0]["source_size"]
        )
        for row in sorted(
            (row for row in rows if row["n"]),
            key=lambda row: (1 / row["inclusion"] - 1) / (1 / row["draw"] - 1),
        ):
            assert row["copies"] == full_copies + (row["n"] / 2 <= remaining_budget)
            remaining_budget -= row["n"]
        assert (
            abs(sum(row["copies"] * row["n"] for row in rows) - rows[0]["target"])
            <= max(row["n"] for row in rows) / 2
        )
    assert any(row["inclusion"] == 1 for row in rows_by_source["hot"])


def test_sampling_is_deterministic_and_follows_inclusion_probabilities(skewed):
    mixed_rows = collect_sorted_by_id(skewed(1))
    assert (
        mixed_rows
        == collect_sorted_by_id(skewed(7))
        != collect_sorted_by_id(skewed(1, seed=1))
    )
    hot_rows = np.array(
        sorted(
            (row["inclusion"], row["copies"])
            for row in mixed_rows
            if row["source"] == "hot"
        )
    )
    tercile_means = np.array(
        [tercile.mean(axis=0) for tercile in np.array_split(hot_rows, 3)]
    )
    assert tercile_means[2, 0] - tercile_means[0, 0] > 0.1
    assert tercile_means[:, 1] == pytest.approx(tercile_means[:, 0], abs=0.05)


def test_samples_duplicate_rows_together_and_preserves_other_columns(spark):
    docs_df = make_edge_case_id_docs(spark, "three whole words")
    size_col = word_count(F.col("text"))
    mixed_rows = explode_copies(
        mix_sources(
            docs_df, assign_cyclic_weights(docs_df, [1]), size_col, total_ratio=1.5
        )
    ).collect()
    copy_counts = Counter((row["doc_id"], row["copy_no"]) for row in mixed_rows)
    assert (copy_counts[None, 1], copy_counts[1, 1], copy_counts[2, 1]) == (
        1,
        2,
        2,
    ) and copy_counts[1, 2] in (0, 2)
    assert {
        (row["key"], row["rank"], row["row"], row["a.b"]) for row in mixed_rows
    } == {("mine",) * 4}
    empty_df = documents(spark, [])
    assert (
        mix_sources(empty_df, assign_cyclic_weights(empty_df, [1]), size_col).count()
        == 0
    )
