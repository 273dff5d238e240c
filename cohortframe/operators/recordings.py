"""File-level analysis of recordings: completeness checks, duplicate detection and upload statistics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions import paths
from cohortframe.functions.cells import coerce_numeric
from cohortframe.functions.statistics import varies
from cohortframe.functions.times import seconds_between
from cohortframe.model.dictionary import ID_COLUMN
from cohortframe.model.instruments import KSS
from cohortframe.operators.layout import (
    is_recording_file,
    is_signal_file,
    filter_subject_entries,
)
from cohortframe.operators.sheets import select_items
from cohortframe.scaling.as_of import as_of_join
from cohortframe.scaling.components import connected_components
from cohortframe.scaling.joins import lookup_join
from cohortframe.scaling.scratch import materialize

RATING_VALIDITY_WINDOW = timedelta(hours=24)
PERCENTILES = (1, 50, 90, 99)

# A quantile rank error of 0.1%, and 2^14 HyperLogLog registers for a standard error of 0.8% in distinct counts.
_QUANTILE_ACCURACY = 1_000
_SKETCH_BITS = 14


def filter_signal_files(manifest: DataFrame) -> DataFrame:
    """The manifest rows that hold samples, with their subject as ``participant_id``."""
    return filter_subject_entries(manifest).where(is_signal_file())


def compute_signal_totals(manifest: DataFrame) -> DataFrame:
    """Compute the number and total size of the signal files described by each sidecar ``path``."""
    by_sidecar = filter_signal_files(manifest).groupBy(
        paths.get_recording_sidecar_path(F.col("path")).alias("path")
    )
    return by_sidecar.agg(
        F.count("*").alias("n_signal_files"), F.sum("size_bytes").alias("signal_bytes")
    )


def find_incomplete_recordings(manifest: DataFrame) -> DataFrame:
    """Find recordings, keyed by ``stem``, that are missing signal data, a header, a sidecar or a channel list."""
    path, kind = F.col("path"), F.col("kind")
    files = manifest.where(is_recording_file()).select(
        paths.stem(path).alias("stem"),
        paths.file_kind(path).alias("kind"),
        "size_bytes",
    )
    is_signal = paths.has_signal_extension(kind)

    def has_file(file_kind: str) -> Column:
        return F.bool_or(kind == file_kind)

    flags = {
        "no_signal": ~F.bool_or(is_signal),
        "empty_signal": F.bool_or(is_signal & F.col("size_bytes").eqNullSafe(0)),
        "no_header": (
            has_file("eeg.eeg") & ~(has_file("eeg.vhdr") & has_file("eeg.vmrk"))
        )
        | (has_file("eeg.fdt") & ~has_file("eeg.set")),
        "no_sidecar": ~has_file("eeg.json"),
        "no_channels": ~has_file("channels.tsv"),
    }
    flag_columns = (flag.alias(name) for name, flag in flags.items())
    return (
        files.groupBy("stem")
        .agg(F.count("*").alias("n_files"), *flag_columns)
        .where(F.greatest(*flags))
    )


def find_duplicate_candidates(manifest: DataFrame) -> DataFrame:
    """Find signal files with the same size as another subject's file. Only these need a checksum for comparison."""
    files = materialize(
        filter_signal_files(manifest).select(ID_COLUMN, "path", "is_file", "size_bytes")
    )
    shared_sizes = (
        files.groupBy("size_bytes")
        .agg(varies(ID_COLUMN).alias("is_shared"))
        .where("is_shared")
    )
    return lookup_join(files, shared_sizes, ["size_bytes"], "left_semi").drop(ID_COLUMN)


def find_duplicate_signal_files(manifest: DataFrame) -> DataFrame:
    """Find non-empty signal files duplicated across subjects, with the lowest ``subject`` id as ``first_subject``."""
    content_keys = ["checksum", "size_bytes"]
    comparable_files = filter_signal_files(manifest).where(
        F.col("checksum").isNotNull() & (F.col("size_bytes") > 0)
    )
    files = materialize(
        comparable_files.select(
            F.col(ID_COLUMN).alias("subject"), "path", *content_keys
        )
    )
    content_groups = files.groupBy(*content_keys).agg(
        F.min("subject").alias("first_subject"), varies("subject").alias("is_shared")
    )
    return materialize(
        lookup_join(
            files,
            content_groups.where("is_shared").drop("is_shared"),
            content_keys,
            "inner",
        )
    )


def group_linked_subjects(duplicates: DataFrame) -> DataFrame:
    """Group subjects into connected components, linked by the output of ``find_duplicate_signal_files``.

    Each duplicate links its subject only to ``first_subject``, so the edge count grows with the number of files
    rather than with the number of subject pairs that share one.
    """
    edges = duplicates.select(
        F.col("subject").alias("node"), F.col("first_subject").alias("parent")
    )
    members = connected_components(edges).toDF("subject", "group_subject")
    group_sizes = members.groupBy("group_subject").agg(F.count("*").alias("group_size"))
    shared_file_counts = duplicates.groupBy("subject").agg(
        F.count("*").alias("n_shared_files")
    )
    joined_df = lookup_join(members, group_sizes, ["group_subject"], "inner").join(
        shared_file_counts, "subject"
    )
    return joined_df.select("subject", "group_subject", "group_size", "n_shared_files")


def join_sleepiness_ratings(manifest: DataFrame, responses: DataFrame) -> DataFrame:
    """As-of join each signal file to its participant's latest sleepiness rating within ``RATING_VALIDITY_WINDOW``."""
    kss = coerce_numeric(select_items(responses, KSS)[0])
    ratings = responses.where(kss.between(KSS.low, KSS.high)).select(
        ID_COLUMN,
        F.col("submitted_at").alias("moment"),
        F.struct("response_id", kss.alias("kss")).alias("value"),
    )
    files = materialize(
        filter_signal_files(manifest).select(
            "path", ID_COLUMN, F.col("modified_at").alias("moment")
        )
    )
    seconds_before = seconds_between(F.col("latest.moment"), F.col("moment")).alias(
        "seconds_before"
    )
    joined_df = as_of_join(files, ratings, ID_COLUMN, RATING_VALIDITY_WINDOW)
    return joined_df.select(
        "path",
        ID_COLUMN,
        "latest.value.response_id",
        "latest.value.kss",
        seconds_before,
    )


def compute_recording_quantiles(manifest: DataFrame) -> DataFrame:
    """Compute approximate ``PERCENTILES`` of signal file size and upload delay per lab."""
    delay = seconds_between(F.col("modified_at"), F.col("uploaded_at"))
    metrics = filter_signal_files(manifest).select(
        "lab", "size_bytes", delay.alias("delay_seconds")
    )
    values = metrics.unpivot("lab", None, "metric", "value").where(
        F.col("value").isNotNull()
    )
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in PERCENTILES], _QUANTILE_ACCURACY
    )
    quantiles = values.groupBy("lab", "metric").agg(
        F.count("*").alias("n_values"), estimates.alias("estimates")
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    ).alias("percentile", "estimate")
    return quantiles.select("*", by_percentile).select(
        "lab", "metric", "percentile", "n_values", "estimate"
    )


def count_active_subjects(manifest: DataFrame) -> DataFrame:
    """Count files and approximate distinct subjects per lab and month, per lab and overall.

    The manifest is scanned once. The coarser grains are rolled up from the monthly HyperLogLog sketches.
    """
    files = filter_subject_entries(manifest).where("is_file")
    monthly_df = materialize(
        files.groupBy(
            "lab",
            F.trunc(F.col("uploaded_at").cast("date"), "month").alias("upload_month"),
        ).agg(
            F.count("*").alias("n_files"),
            F.hll_sketch_agg(ID_COLUMN, _SKETCH_BITS).alias("subjects"),
        )
    )
    rollup_aggs = [
        F.zeroifnull(F.sum("n_files")).alias("n_files"),
        F.hll_union_agg("subjects").alias("subjects"),
    ]
    rollup_df = (
        monthly_df.withColumn("grain", F.lit("lab_month"))
        .unionByName(
            monthly_df.groupBy("lab").agg(*rollup_aggs, F.lit("lab").alias("grain")),
            allowMissingColumns=True,
        )
        .unionByName(
            monthly_df.agg(*rollup_aggs, F.lit("all").alias("grain")),
            allowMissingColumns=True,
        )
    )
    n_subjects = F.hll_sketch_estimate("subjects").alias("n_subjects")
    return rollup_df.select("grain", "lab", "upload_month", "n_files", n_subjects)
