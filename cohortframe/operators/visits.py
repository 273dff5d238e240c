"""Match questionnaire responses to recording uploads within a time window.

This range join avoids materializing response-upload pairs. Time is bucketed into periods the length of the upload
window, so each window spans the end of one bucket and the start of the next. A window contains an upload if and only
if the first bucket's latest upload is at or after its start, or the second bucket's earliest is at or before its end.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.times import time_bucket_index
from cohortframe.model.dictionary import ID_COLUMN
from cohortframe.operators.phenotypes import identified
from cohortframe.operators.recordings import filter_signal_files

UPLOAD_LEAD_TIME = timedelta(hours=24)
UPLOAD_GRACE_PERIOD = timedelta(hours=168)

_UPLOAD_WINDOW = UPLOAD_LEAD_TIME + UPLOAD_GRACE_PERIOD


def build_visits(responses: DataFrame) -> DataFrame:
    """Return responses that have a participant id and a submission time, with their recording upload deadline."""
    due_at = (F.col("submitted_at") + F.lit(UPLOAD_GRACE_PERIOD)).alias("due_at")
    return (
        identified(responses)
        .select("response_id", ID_COLUMN, "lab", due_at)
        .where(F.col("due_at").isNotNull())
    )


def get_upload_markers(manifest: DataFrame) -> DataFrame:
    """Emit each signal file's upload time as ``last`` in its own bucket and ``next_first`` in the previous one."""
    uploaded_at = F.col("uploaded_at")
    periods_back = F.col("periods_back")
    return (
        filter_signal_files(manifest)
        .withColumn("periods_back", F.explode(F.lit([0, 1])))
        .select(
            ID_COLUMN,
            (time_bucket_index(uploaded_at, _UPLOAD_WINDOW) - periods_back).alias(
                "period"
            ),
            F.when(periods_back == 0, uploaded_at).alias("last"),
            F.when(periods_back == 1, uploaded_at).alias("next_first"),
        )
    )


def assign_visit_periods(visits: DataFrame, struct_name: str) -> DataFrame:
    """Pack each visit into a ``struct_name`` column, keyed by participant and the ``period`` its window starts in."""
    start_period = time_bucket_index(
        F.col("due_at") - F.lit(_UPLOAD_WINDOW), _UPLOAD_WINDOW
    ).alias("period")
    return visits.select(
        ID_COLUMN,
        start_period,
        F.struct("response_id", "lab", "due_at").alias(struct_name),
    )


def is_unmatched(visit: Column) -> Column:
    """Check whether a visit has no upload, given the maximum ``last`` and minimum ``next_first`` of its period."""
    is_matched = (F.col("last") >= visit["due_at"] - F.lit(_UPLOAD_WINDOW)) | (
        F.col("next_first") <= visit["due_at"]
    )
    return ~F.coalesce(is_matched, F.lit(False))
