"""Stateful transformations for the streaming jobs.

Each keeps one state row per key and merges rows with order-independent operations, so late, duplicate and
out-of-order input gives the same result. They also work on batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.cells import null_if_missing
from cohortframe.functions.expressions import constant
from cohortframe.functions.paths import is_valid_path
from cohortframe.functions.scores import has_out_of_range
from cohortframe.functions.statistics import latest
from cohortframe.model.dictionary import ID_COLUMN, NUMERIC_SCORES
from cohortframe.model.instruments import BATTERY, Instrument
from cohortframe.model.template import Template
from cohortframe.operators import roster, scoring, sidecars, visits
from cohortframe.operators.layout import filter_manifest
from cohortframe.operators.phenotypes import identified
from cohortframe.operators.sheets import parse_sheets, with_item_orders
from cohortframe.streaming.pages import ENTRY, PAGE, PagedStateSpec

LATENESS_THRESHOLD = timedelta(hours=24)

MEMBERSHIP_PAGES = PagedStateSpec([ID_COLUMN], {"n_listed": F.max, "last_drop": F.max})
VISIT_PAGES = PagedStateSpec(
    [ID_COLUMN, "period"], {"last": F.max, "next_first": F.min}
)


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row seen for each key.

    Streaming ``dropDuplicates`` has no partial aggregation, so all duplicates of a hot key would reach one task.
    To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {"row": np.arange(len(batch))} | {key: batch[key] for key in keys}
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(keys))


def score_each_sheet(responses: DataFrame, labs: DataFrame) -> DataFrame:
    """Score each sheet independently, without waiting for its export. ``rejected`` maps instruments to reasons."""
    passthrough_cols = ["response_id", ID_COLUMN, "submitted_at"]
    scored = scoring.score_sheets(
        with_item_orders(
            parse_sheets(responses, BATTERY, [*passthrough_cols, "lab"]), labs, BATTERY
        ),
        BATTERY,
    )
    rejected = scoring.rejected_instruments(BATTERY).alias("rejected")
    return scored.select(*passthrough_cols, rejected, *scoring.accepted_scores(BATTERY))


def current_scores(scored: DataFrame) -> DataFrame:
    """Return a ``scores`` map per participant, from score name to its latest non-null value and source sheet."""
    latest_scores = (
        latest(F.col(name).alias("score"), where=F.col(name).isNotNull())
        for name in NUMERIC_SCORES
    )
    scores_by_name = F.map_from_arrays(
        constant(NUMERIC_SCORES, "array<string>"), F.array(*latest_scores)
    )
    return identified(scored).groupBy(ID_COLUMN).agg(scores_by_name.alias("scores"))


def build_export_alerts(responses: DataFrame) -> DataFrame:
    """Return ``n_sheets`` and ``alerts`` (one per affected instrument) for each export with an out-of-range answer."""
    passthrough_cols = ["response_id", "export_id", "received_at"]
    out_of_range_flags = (
        has_out_of_range(instrument).alias(instrument.name) for instrument in BATTERY
    )
    sheets = deduplicate_stream(
        parse_sheets(responses, BATTERY, passthrough_cols).select(
            *passthrough_cols, *out_of_range_flags
        ),
        ["response_id"],
    )

    def build_alert(instrument: Instrument) -> Column:
        return F.struct(
            F.lit(instrument.name).alias("instrument"),
            F.count_if(instrument.name).alias("n_bad_sheets"),
            F.min(
                F.when(F.col(instrument.name), F.struct("received_at", "response_id"))
            ).alias("first_bad"),
        )

    exports = sheets.groupBy("export_id").agg(
        F.count("*").alias("n_sheets"),
        F.array(*map(build_alert, BATTERY)).alias("alerts"),
    )
    triggered_alerts = F.filter("alerts", lambda alert: alert["n_bad_sheets"] > 0)
    return exports.withColumn("alerts", triggered_alerts).where(F.size("alerts") > 0)


def daily_intake(responses: DataFrame) -> DataFrame:
    """Count distinct sheets, distinct participants and late sheets per lab and day.

    Streaming aggregations do not support exact distinct counts, so each row is exploded into a sheet event and a
    participant event, which are deduplicated and then counted.
    """
    intake_date = (
        F.coalesce("submitted_at", "received_at").cast("date").alias("intake_date")
    )
    is_late = F.col("received_at") > F.col("submitted_at") + F.lit(LATENESS_THRESHOLD)
    is_sheet = F.col("is_sheet")
    events = responses.withColumn("is_sheet", F.explode(F.lit([True, False]))).select(
        "lab",
        intake_date,
        F.when(is_sheet, F.col("response_id")).alias("response_id"),
        F.when(is_sheet, is_late).alias("is_late"),
        F.when(~is_sheet, null_if_missing(F.col(ID_COLUMN))).alias(ID_COLUMN),
    )
    return (
        deduplicate_stream(events, events.columns)
        .groupBy("lab", "intake_date")
        .agg(
            F.count("response_id").alias("n_sheets"),
            F.count(ID_COLUMN).alias("n_participants"),
            F.count_if("is_late").alias("n_late"),
        )
    )


def compute_weekly_illegal_share(manifest: DataFrame) -> DataFrame:
    """Return the number of checked files and the share with invalid paths, per lab and 7-day sliding upload window."""
    files = filter_manifest(manifest).select(
        "lab", "uploaded_at", (~is_valid_path(F.col("path"))).alias("is_illegal")
    )
    weekly_counts = files.groupBy(
        "lab", F.window("uploaded_at", "7 days", "1 day")
    ).agg(F.count("*").alias("n_files"), F.count_if("is_illegal").alias("n_illegal"))
    share = (F.col("n_illegal") / F.col("n_files")).alias("illegal_share")
    return weekly_counts.select(
        "lab",
        F.col("window.start").cast("date").alias("window_start"),
        "n_files",
        "n_illegal",
        share,
    )


def build_membership_changes(roster_counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the change stream for ``MEMBERSHIP_PAGES``.

    A late drop can cancel any number of adds, so every add is stored as an entry.
    """
    adds = roster.filter_requests(changes, roster.ADD)
    request_order = roster.request_order()
    drops = roster.filter_requests(changes, roster.DROP).select(
        ID_COLUMN, request_order.alias("last_drop")
    )
    markers = roster_counts.unionByName(drops, allowMissingColumns=True)
    events = markers.unionByName(
        adds.select(ID_COLUMN, request_order.alias(ENTRY)), allowMissingColumns=True
    )
    new_adds = deduplicate_stream(
        adds.select(ID_COLUMN, "change_id", request_order.alias(ENTRY)), ["change_id"]
    ).drop("change_id")
    return MEMBERSHIP_PAGES.changes(
        *(df.where(F.col(ID_COLUMN).isNotNull()) for df in (events, new_adds))
    )


def aggregate_membership_pages(pages: DataFrame) -> DataFrame:
    """Return the roster row count after replaying all requests, and the last request, per participant and page.

    The initial roster rows (``n_listed``) are counted on the first page only.
    """
    n_adds_after_drop = F.size(
        F.filter("entries", lambda add: add > F.col("last_drop"))
    )
    n_listed = F.zeroifnull(F.when(F.col(PAGE) == 0, F.col("n_listed")))
    n_rows = F.when(
        F.col("last_drop").isNull(), n_listed + F.size("entries")
    ).otherwise(n_adds_after_drop)
    last_request = F.greatest(F.array_max("entries"), "last_drop")
    return pages.select(
        ID_COLUMN,
        PAGE,
        n_rows.alias("n_roster_rows"),
        last_request.alias("last_request"),
    )


def build_visit_changes(responses: DataFrame, manifest: DataFrame) -> DataFrame:
    """Build the change stream for ``VISIT_PAGES``.

    A late upload can match any number of visits, so every visit is stored as an entry.
    """
    visits_df = visits.build_visits(responses)
    events = visits.assign_visit_periods(visits_df, ENTRY).unionByName(
        visits.get_upload_markers(manifest), allowMissingColumns=True
    )
    return VISIT_PAGES.changes(
        events,
        visits.assign_visit_periods(
            deduplicate_stream(visits_df, ["response_id"]), ENTRY
        ),
    )


def unmatched_visits(pages: DataFrame) -> DataFrame:
    """Return the ``unmatched`` visits per participant, period and page."""
    unmatched = F.filter("entries", visits.is_unmatched).alias("unmatched")
    return pages.where(F.size("entries") > 0).select(
        ID_COLUMN, "period", PAGE, unmatched
    )


def attach_sidecar_overrides(
    uploaded_sidecars: DataFrame, overrides: DataFrame, template: Template
) -> DataFrame:
    """Return each uploaded sidecar with a map of the ``overrides`` currently in effect for it.

    The state for a path holds its document and the highest-ranked override per template key, so sidecars and
    overrides can arrive in either order.
    """
    usable_overrides = sidecars.filter_usable_overrides(
        sidecars.parse_overrides(overrides), template
    )
    events = uploaded_sidecars.select("path", "uploaded_at", "doc").unionByName(
        usable_overrides, allowMissingColumns=True
    )
    key_name, rank = F.col("key_name"), F.col("rank")
    override_values = F.array(
        *(F.max(F.when(key_name == key, rank))["value"] for key in template.keys)
    ).cast("array<string>")
    state_by_path = events.groupBy("path").agg(
        F.count("uploaded_at").alias("n_uploads"),
        F.max_by("doc", "uploaded_at").alias("doc"),
        F.map_from_arrays(sidecars.tagged_keys(template.keys), override_values).alias(
            "overrides"
        ),
    )
    return state_by_path.where(F.col("n_uploads") > 0).select(
        "path",
        "doc",
        F.map_filter("overrides", lambda _, value: value.isNotNull()).alias(
            "overrides"
        ),
    )
