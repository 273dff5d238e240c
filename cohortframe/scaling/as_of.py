"""A skew-resistant as-of join that avoids pairwise matching and a single window partition per key."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortframe.functions.times import time_bucket_index
from cohortframe.scaling.joins import lookup_join
from cohortframe.scaling.scratch import materialize

_TIME_BUCKET = timedelta(minutes=1)


def as_of_join(
    df: DataFrame, events_df: DataFrame, key: str, tolerance: timedelta
) -> DataFrame:
    """Add ``latest``: the (moment, value) of the key's most recent event at or up to ``tolerance`` before each row.

    Both sides need ``key`` and ``moment`` columns. Events also need a ``value``; ties resolve to the greatest value.

    The distinct timestamps of both sides form one timeline, bucketed into periods of length ``tolerance`` and then
    into short slots. The latest event is forward-filled in three steps: into the next period, across slots, and
    within a slot. Each window partition is therefore limited to the slots of one period or the timestamps of one slot.
    """
    moment, latest = F.col("moment"), F.col("latest")
    candidates_df = events_df.select(
        key, moment, F.struct(moment, "value").alias("latest")
    )
    combined_df = candidates_df.unionByName(
        df.select(key, moment), allowMissingColumns=True
    ).dropna(subset=[key, "moment"])
    timeline_df = materialize(
        combined_df.groupBy(key, moment).agg(
            F.max(latest).alias("latest"),
            F.bool_or(latest.isNull()).alias("is_asked"),
            time_bucket_index(moment, tolerance).alias("period"),
            time_bucket_index(moment, _TIME_BUCKET).alias("slot"),
        )
    )

    def forward_fill(
        target_df: DataFrame, seed_df: DataFrame, window: WindowSpec
    ) -> DataFrame:
        merged_df = target_df.unionByName(
            seed_df.where(latest.isNotNull()), allowMissingColumns=True
        )
        return merged_df.withColumn("latest", F.max(latest).over(window))

    slots_df = timeline_df.groupBy(key, "period", "slot").agg(
        F.max(latest).alias("latest")
    )
    prior_slots_window = (
        Window.partitionBy(key, "period")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slot_starts_df = forward_fill(
        slots_df,
        slots_df.select(key, (F.col("period") + 1).alias("period"), latest),
        prior_slots_window,
    )
    within_slot_window = Window.partitionBy(key, "period", "slot").orderBy(moment)
    filled_df = forward_fill(
        timeline_df, slot_starts_df.dropna(subset="slot"), within_slot_window
    )
    matches_df = filled_df.where(
        F.col("is_asked") & (latest["moment"] >= moment - F.lit(tolerance))
    )
    return lookup_join(df, matches_df.select(key, moment, latest), [key, "moment"])
