"""Mix sources to target weights with Pareto order sampling (Rosén 1997), using only built-in DataFrame functions.

If a source's target is 1.4 times its size, every document is included once and the remaining 0.4 is sampled without
replacement: documents are ranked by random odds divided by inclusion odds and selected in that order. The sample size
is measured in words, since a fixed document count could miss the target by a wide margin when lengths vary.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortframe.functions.expressions import with_optimizer_barrier, named
from cohortframe.llm.documents import (
    null_safe_group_key,
    join_groups,
    one_based_range,
    deterministic_uniform,
)
from cohortframe.scaling.scratch import materialize

ADDED_COLUMNS = ("size", "source_size", "target", "inclusion", "copies")


def assign_cyclic_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    key = null_safe_group_key(F.col("source"))
    range_partitioned = sources.select("source").distinct().repartitionByRange(key)
    partitioned = materialize(
        range_partitioned.withColumn("part", F.spark_partition_id())
    )
    preceding_count = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    partition_offsets = (
        partitioned.groupBy("part")
        .count()
        .select("part", preceding_count.alias("first"))
    )
    row_index = (
        F.col("first")
        + F.row_number().over(Window.partitionBy("part").orderBy(key))
        - 1
    )
    weight = F.get(
        F.lit([float(value) for value in cycle]), (row_index % len(cycle)).cast("int")
    )
    return partitioned.join(partition_offsets, "part").select(
        "source", weight.alias("weight")
    )


def allocate_targets(
    sources: DataFrame, total_ratio: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` column to a materialized DataFrame with ``source_size`` and ``weight`` columns.

    A budget of ``total_ratio`` times the total size is split across sources by weight. Each target is capped at
    ``max_copies`` times its source's size, and the excess is redistributed until no source exceeds its cap.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = max_copies * size
    size_per_weight = 0.0
    n_capped = None
    while True:
        is_capped = cap <= weight * size_per_weight
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            (
                total_ratio * F.sum(size) - F.sum(F.when(is_capped, cap).otherwise(0))
            ).alias("left"),
            F.sum(F.when(~is_capped, weight)).alias("weight"),
        ).first()
        if totals["n_full"] == n_capped or not totals["weight"]:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * size_per_weight)
            )
        size_per_weight = max(size_per_weight, totals["left"] / totals["weight"])
        n_capped = totals["n_full"]


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    total_ratio: float = 1.0,
    max_copies: int = 2,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, the per-source ``source_size`` and ``target``, ``inclusion`` and ``copies`` to every row.

    ``docs`` must have ``doc_id`` and ``source`` columns. ``weights`` has one ``weight`` per ``source``; sources without
    a weight get no copies. ``inclusion`` is the probability of one extra copy beyond the guaranteed ones. It is
    proportional to ``preference``, which defaults to log(1 + size) to favor complete texts over fragments. Each
    source's selected word count is within half a document of its target, and the result is deterministic for the same
    IDs and seed.

    A null source is treated as its own group. Null sizes are treated as 0, and rows of size 0 get no copies. Rows with
    a null or non-positive preference get only the guaranteed copies. Rows with tied ranks, such as duplicates, are
    included or excluded together. Input columns with the same names as the added columns are overwritten. Empty input
    returns no rows.
    """
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ADDED_COLUMNS
    ]
    rows = docs.select(
        F.struct(*map(named, passthrough_cols)).alias("row"),
        null_safe_group_key(F.col("source")).alias("key"),
        deterministic_uniform(F.lit(seed), F.col("doc_id")).alias("draw"),
        (F.lit(None) if preference is None else preference)
        .cast("double")
        .alias("preference"),
        with_optimizer_barrier(F.greatest(size.cast("long"), F.lit(0))).alias("size"),
    )
    sampling_weight = (
        F.log1p("size")
        if preference is None
        else F.greatest(F.nanvl("preference", F.lit(0.0)), F.lit(0.0))
    )
    # Cast to decimal so that sums, and therefore ranks, do not depend on aggregation order.
    rows = rows.withColumn(
        "preference", F.least(sampling_weight, F.lit(1e10)).cast("decimal(17, 6)")
    )

    doc_stats = materialize(rows.drop("row"))
    quotas = materialize(_compute_quotas(doc_stats, weights, total_ratio, max_copies))
    rank_cutoffs = _compute_rank_cutoffs(join_groups(doc_stats, quotas, F.col("key")))
    with_cutoffs = join_groups(
        rows, materialize(quotas.join(rank_cutoffs, "key", "left")), F.col("key")
    )
    is_sampled = F.coalesce(_pareto_rank() <= F.col("last_rank"), F.lit(False))
    copies = F.when(
        F.col("size") > 0, F.col("whole_copies") + is_sampled.cast("int")
    ).otherwise(0)
    return with_cutoffs.select(
        "row.*",
        "size",
        "source_size",
        "target",
        _inclusion_probability().alias("inclusion"),
        copies.alias("copies"),
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per copy, with a 1-based ``copy_no``."""
    return mixed.withColumn(
        "copy_no", F.explode(one_based_range(F.col("copies")))
    ).drop(*ADDED_COLUMNS)


def build_mixed_corpus(
    docs: DataFrame, mix: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``mix`` and then ``explode_copies``, preserving all input columns.

    ``mix`` can read ``doc_id``, ``source`` and ``text``. If ``docs`` already has a ``copy_no`` column, underscores are
    appended to the new column's name until it is unique.
    """
    packed = docs.select(F.struct("*").alias("document"), "doc_id", "source", "text")
    copy_col = "copy_no"
    while copy_col in map(str.lower, docs.columns):
        copy_col += "_"
    return explode_copies(mix(packed)).select(
        "document.*", F.col("copy_no").alias(copy_col)
    )


def _compute_quotas(
    doc_stats: DataFrame, weights: DataFrame, total_ratio: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, its guaranteed ``whole_copies`` and the ``remainder`` to sample, in words."""
    totals = doc_stats.groupBy("key").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * F.col("preference"))
        .cast("double")
        .alias("preferred_size"),
        F.ceil(F.sqrt(F.count("*"))).alias("n_bins"),
    )
    source_weights = weights.groupBy(
        null_safe_group_key(F.col("source")).alias("key")
    ).agg(F.max("weight").alias("weight"))
    weighted = totals.join(source_weights, "key", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    whole_copies = F.coalesce(
        F.floor(F.try_divide("target", "source_size")), F.lit(0)
    ).cast("int")
    return allocate_targets(materialize(weighted), total_ratio, max_copies).withColumns(
        {
            "whole_copies": whole_copies,
            "remainder": F.col("target") - whole_copies * F.col("source_size"),
        }
    )


def _inclusion_probability() -> Column:
    probability = F.try_divide(
        F.col("remainder") * F.col("preference").cast("double"), F.col("preferred_size")
    )
    return F.least(F.coalesce(probability, F.lit(0.0)), F.lit(1.0))


def _pareto_rank() -> Column:
    """Return random odds divided by inclusion odds: 0 if the inclusion probability is 1, and null if it is 0."""
    draw = F.col("draw")
    inclusion = _inclusion_probability()
    return F.try_divide(draw / (1 - draw) * (1 - inclusion), inclusion)


def _compute_rank_cutoffs(rows: DataFrame) -> DataFrame:
    """Find the rank cutoff for each source that brings the sampled word count closest to its remainder.

    To avoid sorting an entire source in one task, its n ranks are aggregated into about sqrt(n) bins, and only the
    boundary bin, where the cumulative size reaches the remainder, is sorted.
    """
    rank = F.col("rank")
    ranked = (
        rows.withColumn("rank", _pareto_rank())
        .where(rank.isNotNull() & (F.col("size") > 0))
        .select(
            "key",
            "size",
            "rank",
            "remainder",
            F.floor(F.col("n_bins") * (1 - 1 / (1 + rank))).alias("bin"),
        )
    )

    def preceding_size(order_col: str) -> Column:
        return F.sum("size").over(Window.partitionBy("key").orderBy(order_col)) - F.col(
            "size"
        )

    bins = ranked.groupBy("key", "bin").agg(
        F.sum("size").alias("size"),
        F.max("rank").alias("top"),
        F.max("remainder").alias("remainder"),
    )
    remaining_quota = F.col("room")
    boundary_bins = materialize(
        bins.withColumn("room", F.col("remainder") - preceding_size("bin"))
        .withColumn(
            "earlier_top", F.lag("top").over(Window.partitionBy("key").orderBy("bin"))
        )
        .where(remaining_quota > 0)
        .groupBy("key")
        .agg(
            F.max(
                F.struct(F.col("bin").alias("last_bin"), "room", "earlier_top")
            ).alias("edge")
        )
        .select("key", "edge.*")
    )
    boundary_rows = join_groups(ranked, boundary_bins, F.col("key")).where(
        F.col("bin") == F.col("last_bin")
    )
    size_by_rank = boundary_rows.groupBy("key", "rank", "room", "earlier_top").agg(
        F.sum("size").alias("size")
    )
    within_quota = preceding_size("rank") + F.col("size") / 2 <= remaining_quota
    selected_ranks = size_by_rank.select(
        "key", F.when(within_quota, rank).otherwise(F.col("earlier_top")).alias("rank")
    )
    return selected_ranks.groupBy("key").agg(F.max("rank").alias("last_rank"))
