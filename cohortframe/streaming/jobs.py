"""Streaming job entry points.

Each job incrementally processes new input files, updates its tables in ``output_dir`` and returns the current
result. Rerunning it with the same directory, on a schedule or after a stop, resumes from the checkpoint without
losing or duplicating rows. With ``follow``, it keeps polling for new files until stopped. Late rows are never
dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.model.dictionary import ID_COLUMN, ROSTER, SCORES
from cohortframe.operators import layout, roster, sidecars
from cohortframe.sources.inputs import Inputs
from cohortframe.sources.tables import read_table, stream_table
from cohortframe.streaming import aggregates
from cohortframe.streaming.pages import PAGE
from cohortframe.streaming.runner import StreamFolder


def _build_scored_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.score_each_sheet(
        stream_table(spark, data_dir, "responses"), read_table(spark, data_dir, "labs")
    )


def stream_score_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Score sheets as they arrive and append each to ``scores`` exactly once, even if it is redelivered.

    Each sheet is validated on its own answers only. Rejected instruments are written to ``quarantine`` with the reason.
    """
    folder = StreamFolder(spark, "stream_score_responses", output_dir, follow)
    sheets = aggregates.deduplicate_stream(
        _build_scored_stream(spark, data_dir), ["response_id"]
    )

    def explode_rejections(df: DataFrame) -> DataFrame:
        return df.select(
            "response_id",
            ID_COLUMN,
            F.explode("rejected").alias("instrument", "reason"),
        )

    scores_table = folder.table("scores", sheets.schema)
    quarantine_table = folder.table("quarantine", explode_rejections(sheets).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.write(
            explode_rejections(scores_table.write(batch_df, batch_id)), batch_id
        )

    folder.catch_up(scores=(sheets, write_batch))
    return scores_table.read().select(
        "response_id", ID_COLUMN, F.size("rejected").alias("n_rejected"), *SCORES
    )


def stream_phenotype_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Upsert each participant's latest value of every score. Nulls and late-arriving older sheets never overwrite it."""
    folder = StreamFolder(spark, "stream_phenotype_upsert", output_dir, follow)
    current_scores = folder.maintain(
        "current_scores",
        aggregates.current_scores(_build_scored_stream(spark, data_dir)),
        [ID_COLUMN],
    )
    scores = current_scores.select(
        ID_COLUMN, F.explode("scores").alias("score_name", "sheet")
    ).where(F.col("sheet").isNotNull())
    return scores.select(
        ID_COLUMN,
        "score_name",
        "sheet.score",
        "sheet.response_id",
        "sheet.submitted_at",
    )


def stream_export_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain a table of alerts for the exports and instruments that contain an out-of-range answer."""
    folder = StreamFolder(spark, "stream_export_checks", output_dir, follow)
    alerts = aggregates.build_export_alerts(stream_table(spark, data_dir, "responses"))
    return (
        folder.maintain("alerts", alerts, ["export_id"])
        .select("export_id", "n_sheets", F.inline("alerts"))
        .select(
            "export_id",
            "instrument",
            "n_bad_sheets",
            "n_sheets",
            F.col("first_bad.response_id").alias("first_bad_response_id"),
            F.col("first_bad.received_at").alias("first_bad_at"),
        )
    )


def stream_daily_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Track recruitment by counting sheets, participants and late arrivals per lab and submission date."""
    intake = aggregates.daily_intake(stream_table(spark, data_dir, "responses"))
    folder = StreamFolder(spark, "stream_daily_intake", output_dir, follow)
    return folder.maintain("daily_intake", intake, ["lab", "intake_date"])


def stream_layout_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Monitor each lab's share of invalid paths over a 7-day sliding window and append them to ``illegal_paths``."""
    folder = StreamFolder(spark, "stream_layout_monitor", output_dir, follow)
    manifest = stream_table(spark, data_dir, "file_manifest")
    shares = aggregates.compute_weekly_illegal_share(manifest)
    invalid_paths = layout.find_invalid_paths(manifest).select(
        "path", "lab", "uploaded_at"
    )
    shares_table = folder.table("weekly_shares", shares.schema, ["lab", "window_start"])
    invalid_paths_table = folder.table("illegal_paths", invalid_paths.schema)
    folder.catch_up(
        weekly_shares=(shares, shares_table.write),
        illegal_paths=(invalid_paths, invalid_paths_table.write),
    )
    return shares_table.read()


def stream_sidecar_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Conform each sidecar to the template on upload, and again whenever an override for it arrives.

    The ``sidecars`` table stores ``conformed_json`` for accepted sidecars. For a rejected sidecar, the column is
    populated as soon as an override supplies the missing values.
    """
    folder = StreamFolder(spark, "stream_sidecar_updates", output_dir, follow)
    template = Inputs(spark, data_dir).template
    uploaded_sidecars, overrides = (
        stream_table(spark, data_dir, name)
        for name in ("sidecars", "sidecar_overrides")
    )
    updated_sidecars = aggregates.attach_sidecar_overrides(
        uploaded_sidecars, overrides, template
    )
    conformed = sidecars.apply_template(
        sidecars.parse_sidecars(updated_sidecars), template
    ).select(
        "path",
        "outcome",
        sidecars.count_overridden(template).alias("n_overridden"),
        sidecars.count_defaulted(template).alias("n_defaulted"),
        sidecars.format_keys("required").alias("required_keys"),
        F.when(
            F.col("outcome") == sidecars.ACCEPTED, sidecars.conformed_json(template)
        ).alias("conformed_json"),
    )
    return folder.maintain("sidecars", conformed, ["path"]).drop("conformed_json")


def stream_roster_membership(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain study membership from the initial roster and change requests that may arrive out of order.

    Each micro-batch reads and writes state only for the participants it affects. In the ``membership`` table, a
    participant with many adds is split across several pages, which ``operators.roster.membership`` sums.
    """
    folder = StreamFolder(spark, "stream_roster_membership", output_dir, follow)
    roster_counts = (
        Inputs(spark, data_dir)
        .study([ROSTER])
        .rows.groupBy(ID_COLUMN)
        .agg(F.count("*").alias("n_listed"))
    )
    initial_counts = folder.opening_rows("starting_roster", roster_counts)
    changes = stream_table(spark, data_dir, "roster_changes")
    pages = folder.paged(
        "dealt_requests",
        aggregates.MEMBERSHIP_PAGES,
        aggregates.build_membership_changes(initial_counts, changes),
    )
    return roster.membership(
        folder.maintain(
            "membership",
            aggregates.aggregate_membership_pages(pages),
            [ID_COLUMN, PAGE],
        )
    )


def stream_unrecorded_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Track sheets with no recording uploaded between one day before and one week after submission.

    A sheet is removed from the result once a matching upload is seen, regardless of which arrives first.
    """
    folder = StreamFolder(spark, "stream_unrecorded_visits", output_dir, follow)
    responses, manifest = (
        stream_table(spark, data_dir, name) for name in ("responses", "file_manifest")
    )
    pages = folder.paged(
        "dealt_visits",
        aggregates.VISIT_PAGES,
        aggregates.build_visit_changes(responses, manifest),
    )
    unmatched_df = folder.maintain(
        "unmatched_visits",
        aggregates.unmatched_visits(pages),
        [ID_COLUMN, "period", PAGE],
    )
    return unmatched_df.select(ID_COLUMN, F.inline("unmatched")).select(
        "response_id", ID_COLUMN, "lab", "due_at"
    )
