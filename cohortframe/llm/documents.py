"""Tokenization, deduplication, grouping and bounded sampling of documents, using only DataFrame functions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cohortframe.functions.expressions import constant, named
from cohortframe.scaling.joins import lookup_join
from cohortframe.scaling.scratch import materialize
from cohortframe.scaling.sizes import (
    collect_bounded,
    create_literal_df,
    measure_size_bytes,
    get_min_task_count,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum in-memory size for broadcasting a table with one row per source or stratum. Larger tables use a salted join.
GROUP_BROADCAST_BYTES = 32 << 20

# Number of groups (a few megabytes each) that one task sorts and processes.
GROUPS_PER_TASK = 32


def words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the ``words`` in the text."""
    return F.size(words(text)).cast("long")


def one_based_range(last: Column) -> Column:
    """Return 1 through ``last``, or an empty array if ``last`` is below 1, where ``sequence`` would count down."""
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(
        F.array().cast("array<int>")
    )


def deterministic_uniform(*keys: Column) -> Column:
    """Hash the keys to a number in the open interval (0, 1), so retries and reruns get the same value."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def estimate_num_partitions(rows: DataFrame, n_groups: int) -> int:
    """Return a partition count for about ``n_groups`` bounded-size groups, so tasks do not grow with the corpus."""
    return max(get_min_task_count(rows), math.ceil(n_groups / GROUPS_PER_TASK))


def repartition_and_group(rows: DataFrame, key: str, n_groups: int) -> GroupedData:
    """Group by ``key``, repartitioning first if ``n_groups`` needs more partitions than the session default.

    Spark only coalesces shuffle partitions and never adds more on its own.
    """
    n_partitions = estimate_num_partitions(rows, n_groups)
    return (
        rows.repartition(n_partitions, key)
        if n_partitions > get_min_task_count(rows)
        else rows
    ).groupBy(key)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, dropping rows with a null id.

    Among duplicates, the row whose text sorts first is kept, with null text treated as empty. Ties are broken by the
    row's JSON representation, so the result is deterministic. Only rows with duplicate ids are aggregated, and they
    are materialized so that reading the result again does not repeat the aggregation.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if duplicate_ids.count() == 0:
        return docs
    duplicate_ids = materialize(duplicate_ids)
    row = F.struct(*map(named, docs.columns))
    is_duplicate = docs["doc_id"] == duplicate_ids["doc_id"]
    min_row = F.min_by(row, F.struct(F.coalesce("text", F.lit("")), F.to_json(row)))
    deduplicated = (
        docs.join(duplicate_ids, is_duplicate, "left_semi")
        .groupBy("doc_id")
        .agg(min_row.alias("row"))
    )
    return docs.join(duplicate_ids, is_duplicate, "left_anti").union(
        materialize(deduplicated.select("row.*"))
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose id is not in ``rejected``, keeping all columns.

    The ids are materialized first so that Spark knows their size and can avoid shuffling the texts when there are few.
    """
    ids = materialize(rejected.select("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def null_safe_group_key(name: Column) -> Column:
    """Build a non-null join key for a source or stratum. Keys sort in name order, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), name.cast("string")), F.lit("1"))


def join_groups(rows: DataFrame, groups: DataFrame, key: Column) -> DataFrame:
    """Left join ``rows`` to ``groups``, matching ``key`` against the first column of ``groups``.

    ``groups`` must be a materialized table of short values. The join tolerates heavily skewed keys.
    """
    name = groups.columns[0]
    keyed = rows.withColumn(name, key)
    if measure_size_bytes(groups) <= GROUP_BROADCAST_BYTES:
        return keyed.join(F.broadcast(groups), name, "left")
    return lookup_join(keyed, groups, [name])


def bounded_sample(docs: DataFrame, most_rows: int, most_bytes: int) -> DataFrame:
    """Sample whole documents for training: at most ``most_rows`` distinct texts totalling at most ``most_bytes``.

    Texts are taken in hash order, skipping any that exceed the remaining byte budget. The sample does not depend on
    partitioning. A ``draw`` column is added as a sort key.
    """
    candidates = docs.where(F.col("text").isNotNull()).withColumn(
        "draw", deterministic_uniform(F.col("text"))
    )
    sizes = candidates.groupBy("draw").agg(
        F.max(F.octet_length("text")).alias("n_bytes")
    )
    selected, remaining_bytes = [], most_bytes
    for draw, n_bytes in sizes.orderBy("draw").take(most_rows):
        if n_bytes <= remaining_bytes:
            selected.append({"draw": draw})
            remaining_bytes -= n_bytes
    return _deduplicate_draws(candidates, selected, docs.columns)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, most_rows: int, most_bytes: int
) -> DataFrame:
    """Return a ``bounded_sample`` of the texts joined with ``labels``, which must have one row per ``doc_id``.

    Labels without a matching document do not count towards the limits. Only ids are shuffled, and at most
    ``most_rows`` labels are broadcast.
    """
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = materialize(
        matched_labels.orderBy(F.xxhash64("doc_id")).limit(most_rows)
    )
    labelled = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
    return bounded_sample(materialize(labelled), most_rows, most_bytes)


def balanced_sample(
    docs: DataFrame, key: str, most_rows: int, most_bytes: int, most_groups: int
) -> tuple[DataFrame, list[str]]:
    """Return a ``bounded_sample`` stratified evenly by the string column ``key``, and the groups omitted from it.

    Each group's shortest text is selected first, so a group is omitted only if the limits cannot fit one text per
    group. The groups then draw roughly equal numbers of distinct texts, and each fills an equal share of the remaining
    bytes. Budget unused by small groups is redistributed to larger ones. Rows with a null ``key`` are ignored.
    """
    candidates = docs.dropna(subset=["text", key]).withColumn(
        "draw", deterministic_uniform(F.col("text"), F.col(key))
    )
    sizes = materialize(
        candidates.groupBy(key, "draw").agg(
            F.max(F.octet_length("text")).alias("n_bytes")
        )
    )
    summary = sizes.groupBy(key).agg(
        F.count("*").alias("n"), F.min(F.struct("n_bytes", "draw")).alias("shortest")
    )
    groups = sorted(
        collect_bounded(summary, most_groups, f"the list of {key} values"),
        key=lambda row: row["shortest"],
    )

    selected = []
    remaining_bytes = most_bytes
    queues = {}
    for name, _, (n_bytes, draw) in groups[:most_rows]:
        if n_bytes <= remaining_bytes:
            selected.append({"draw": draw})
            remaining_bytes -= n_bytes
            queues[name] = []

    # Multiplying the draw by the group's distinct text count approximates the text's rank within its group.
    approx_rank = (
        F.col("draw")
        * constant({name: n for name, n, _ in groups}, "map<string, bigint>")[
            F.col(key)
        ]
    )
    unselected = sizes.where(
        F.col(key).isin(list(queues))
        & ~F.col("draw").isin([row["draw"] for row in selected])
    )
    for row in unselected.orderBy(approx_rank, "draw").take(most_rows - len(selected)):
        queues[row[key]].append(row)
    for n_processed, queue in enumerate(
        sorted(queues.values(), key=lambda rows: sum(row["n_bytes"] for row in rows))
    ):
        reserved_bytes = remaining_bytes - remaining_bytes // (
            len(queues) - n_processed
        )
        for _, draw, n_bytes in queue:
            if n_bytes <= remaining_bytes - reserved_bytes:
                selected.append({"draw": draw})
                remaining_bytes -= n_bytes
    return _deduplicate_draws(candidates, selected, docs.columns), sorted(
        row[key] for row in groups if row[key] not in queues
    )


def _deduplicate_draws(
    candidates: DataFrame, selected: list[dict], columns: list[str]
) -> DataFrame:
    sample = candidates.join(
        F.broadcast(
            create_literal_df(candidates.sparkSession, selected, "draw double")
        ),
        "draw",
        "left_semi",
    )
    return (
        sample.groupBy("draw")
        .agg(F.min(F.struct(*columns)).alias("row"))
        .select("draw", "row.*")
    )
