"""Equi-joins that stay balanced when the join key is skewed.

Adaptive query execution only splits a skewed partition if both sides come directly from a shuffle. That does not hold
for the common case here, a DataFrame joined to its own aggregate, so these joins split hot keys explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.scaling.bloom import with_bloom_test
from cohortframe.scaling.scratch import materialize
from cohortframe.scaling.sizes import (
    MEGABYTE,
    is_decoded_size_within,
    is_file_size_within,
    get_min_task_count,
)

BROADCAST_BYTES = 4 * MEGABYTE
BROADCAST_DECODED_BYTES = 128 * MEGABYTE
UNSALTED_BYTES = 8 * MEGABYTE
HOT_KEY_ROWS = 50_000
HOT_KEYS_PER_TASK = 4
PROBE_SHARE = 0.01
TILE_ROWS = 1_000


def _can_broadcast(table: DataFrame) -> bool:
    return is_file_size_within(table, BROADCAST_BYTES) and is_decoded_size_within(
        table, BROADCAST_DECODED_BYTES
    )


def hot_key_hashes(rows: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys, estimated from a sample. They affect the query plan but never the result.

    A key is hot if it has at least ``HOT_KEY_ROWS`` rows and ``HOT_KEYS_PER_TASK`` keys of its size would fill an
    average task. At most that many keys per task can be hot, so the list is both bounded and complete.
    """
    max_hot_keys = HOT_KEYS_PER_TASK * get_min_task_count(rows)
    counts_df = (
        rows.select(F.xxhash64(*on).alias("key"))
        .sample(PROBE_SHARE, seed=0)
        .rollup("key")
        .count()
    )
    frequent_df = counts_df.where(F.col("count") >= HOT_KEY_ROWS * PROBE_SHARE).orderBy(
        F.desc("count")
    )
    counts_by_key = dict(frequent_df.take(1 + max_hot_keys))
    n_sampled = counts_by_key.pop(None, 0)
    return [
        key for key, count in counts_by_key.items() if count * max_hot_keys >= n_sampled
    ]


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` of any size that has at most a few rows per key.

    Rows with a hot key are salted by source partition ID, which is stable across task retries, and the matching
    lookup rows are replicated for each salt. ``how`` must be inner, left, left_semi or left_anti.
    """
    hot_hashes = (
        []
        if rows.isStreaming or is_file_size_within(rows, UNSALTED_BYTES)
        else hot_key_hashes(rows, on)
    )
    if not hot_hashes:
        return rows.join(table, list(on), how)
    is_hot = F.xxhash64(*on).isin(hot_hashes)
    n_salts = get_min_task_count(rows)
    salted_df = rows.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
    )
    replicated_df = table.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))),
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def stored_lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``lookup_join``, but broadcast ``table`` if its source files are small. It must be no larger than those files."""
    if _can_broadcast(table):
        return rows.join(F.broadcast(table), list(on), how)
    return lookup_join(rows, table, on, how)


def bloom_filter_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join to a materialized table with unique keys, optimized for a low match rate.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead. Rows rejected by the filter
    skip the shuffle. The remaining candidates are salted by source partition ID, and each distinct (key, salt) pair is
    looked up once. This splits hot keys without having to sample for them.
    """
    if _can_broadcast(table):
        return rows.join(F.broadcast(table), list(on), "left")
    flagged_df = with_bloom_test(rows, table, on, "_may_match")
    salted_keys = [*on, "_salt"]
    candidates_df = materialize(
        flagged_df.where("_may_match").withColumn("_salt", F.spark_partition_id())
    )
    matches_df = (
        candidates_df.select(*salted_keys)
        .distinct()
        .join(table.hint("merge"), list(on))
    )
    joined_df = candidates_df.join(materialize(matches_df), salted_keys, "left")
    return joined_df.unionByName(
        flagged_df.where("NOT _may_match"), allowMissingColumns=True
    ).drop("_may_match", "_salt")


def tiled_join(left_df: DataFrame, right_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join of two materialized, deduplicated tables.

    Each key's matches are split into tiles of about ``TILE_ROWS`` rows per side, which are distributed across tasks.
    """
    n_tasks = get_min_task_count(left_df)
    tile_keys = [*on, "_left_tile", "_right_tile"]
    if _can_broadcast(right_df):
        return left_df.repartition(n_tasks).join(F.broadcast(right_df), list(on))

    def count_tiles(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(*on).agg(F.ceil(F.count("*") / TILE_ROWS).alias(count_col))

    counts_df = materialize(
        count_tiles(left_df, "_left_tile").join(
            count_tiles(right_df, "_right_tile"), list(on)
        )
    )

    def assign_tiles(df: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
        bucketed_df = stored_lookup_join(df, counts_df, on, "inner").withColumn(
            hash_col, F.pmod(F.xxhash64(*df.columns), hash_col)
        )
        return bucketed_df.withColumn(
            explode_col, F.explode(F.sequence(F.lit(0), F.col(explode_col) - 1))
        ).repartition(n_tasks, *tile_keys)

    left_tiles_df = assign_tiles(left_df, "_left_tile", "_right_tile")
    right_tiles_df = assign_tiles(right_df, "_right_tile", "_left_tile")
    return left_tiles_df.join(right_tiles_df.hint("merge"), tile_keys).drop(
        "_left_tile", "_right_tile"
    )
