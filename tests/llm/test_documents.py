from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortframe.llm import documents as helpers
from cohortframe.scaling.scratch import materialize
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_edge_case_id_docs,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
)


def test_deduplicate_keeps_one_row_per_id_and_all_columns(spark):
    docs_df = make_edge_case_id_docs(spark, "same")
    deduplicated_df = helpers.deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        (row["doc_id"], row["text"], row["a.b"])
        for row in collect_sorted_by_id(deduplicated_df)
    ] == [
        (1, "same", "mine"),
        (2, "same", "mine"),
    ]


@pytest.mark.parametrize("step", [1, -1])
def test_deduplicate_breaks_ties_independently_of_row_order(spark, step):
    rows = [
        (1, "same", "en", "news"),
        (1, "same", "de", "web"),
        (2, None, "en"),
        (2, "", "en"),
        (3, "alone", "fr"),
    ]
    docs_df = table(spark, rows[::step], DOCUMENTS_SCHEMA, 1).select(
        F.create_map("doc_id", "lang").alias("tags"), "*"
    )
    deduplicated_df = helpers.deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        (row["text"], row["tags"]) for row in collect_sorted_by_id(deduplicated_df)
    ] == [
        ("same", {1: "de"}),
        (None, {2: "en"}),
        ("alone", {3: "fr"}),
    ]


def test_deduplicate_avoids_full_shuffle_when_duplicates_are_rare(spark):
    docs_df = materialize(
        documents(spark, ["text"] * 50).union(documents(spark, ["again"]))
    )
    deduplicated_df = helpers.deduplicate_by_id(docs_df)
    assert deduplicated_df.count() == 50
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)


def test_partition_count_scales_with_group_count(spark):
    def count_groups_per_task(n_groups):
        groups_df = helpers.repartition_and_group(
            spark.range(n_groups), "id", n_groups
        ).count()
        return [
            row["count"]
            for row in groups_df.groupBy(F.spark_partition_id()).count().collect()
        ]

    assert len(count_groups_per_task(helpers.GROUPS_PER_TASK)) <= 4
    assert (
        max(count_groups_per_task(20 * helpers.GROUPS_PER_TASK))
        < 2 * helpers.GROUPS_PER_TASK
    )


def test_bounded_sample_respects_limits_regardless_of_partitioning(spark):
    rng = Random(0)
    texts = [generate_text(rng, 10) for _ in range(60)] * 2 + [None, "x" * 5000]

    def sample_texts(n_partitions, max_rows, max_bytes):
        docs_df = documents(spark, texts, n_partitions).select("text")
        return sorted(
            row["text"]
            for row in helpers.bounded_sample(docs_df, max_rows, max_bytes).collect()
        )

    sampled = sample_texts(1, 100, 1000)
    assert sampled == sample_texts(5, 100, 1000)
    assert 900 < sum(map(len, sampled)) <= 1000 and len(set(sampled)) == len(sampled)
    assert len(sample_texts(2, 7, 10**6)) == 7


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_balanced_sample_splits_budget_evenly_and_redistributes_unused_quota(
    spark, n_partitions
):
    group_specs = {"a": (200, 10), "b": (200, 50), "c": (2, 10), "d": (1, 1000)}
    texts = [
        f"{name}{i}".ljust(length, ".")
        for name, (n_docs, length) in group_specs.items()
        for i in range(n_docs)
    ]
    docs_df = documents(spark, texts + texts[:1] * 2000 + [None], n_partitions)
    docs_df = docs_df.select("text", F.substring("text", 1, 1).alias("kind"))

    def sample_and_count(max_rows, max_bytes):
        sample_df, excluded_groups = helpers.balanced_sample(
            docs_df, "kind", max_rows, max_bytes, most_groups=4
        )
        return dict(sample_df.groupBy("kind").count().collect()), excluded_groups

    assert sample_and_count(1000, 2080) == ({"a": 51, "b": 11, "c": 2, "d": 1}, [])
    assert sample_and_count(3, 2080) == ({"a": 1, "b": 1, "c": 1}, ["d"])


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_join_groups_gives_same_result_with_and_without_broadcast(
    spark, monkeypatch, large_plans, limit
):
    monkeypatch.setattr(helpers, "GROUP_BROADCAST_BYTES", limit)
    join_key = helpers.null_safe_group_key(F.col("text"))
    groups_df = table(
        spark,
        [("hot", 1), (None, 2), ("", 3)],
        {"text": pa.string(), "value": pa.int64()},
    )
    joined_df = helpers.join_groups(
        documents(spark, ["hot"] * 30 + [None, "", "other"]),
        groups_df.select(join_key.alias("key"), "value"),
        join_key,
    )
    assert [row["value"] for row in collect_sorted_by_id(joined_df)] == [1] * 30 + [
        2,
        3,
        None,
    ]
