"""Size checks for choosing between query plans for small and large inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from io import BytesIO
from itertools import accumulate
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortframe.errors import CurationError
from cohortframe.functions.expressions import constant
from cohortframe.sources.location import Location

MEGABYTE = 1 << 20

# Inputs with more files than these limits are treated as large without inspecting each file.
_MAX_FILES_TO_MEASURE = 256
_MAX_FOOTERS_TO_READ = 32

_BYTES_PER_VALUE = 32
_BYTES_PER_ROW = 64
_MIN_SPLIT_BYTES = 4 * MEGABYTE
_NEGLIGIBLE_BYTES = MEGABYTE // 2


def _get_input_files(df: DataFrame, max_files: int) -> list[Location]:
    """Return the source files of ``df``, or an empty list if they are unknown or exceed ``max_files``."""
    uris = [] if df.isStreaming else df.inputFiles()
    return (
        [Location.of(df.sparkSession, unquote(uri)) for uri in uris]
        if len(uris) <= max_files
        else []
    )


def is_file_size_within(df: DataFrame, limit_bytes: int) -> bool:
    """Return whether the source files of ``df`` are known to total at most ``limit_bytes``. Does not run a Spark job."""
    files = _get_input_files(df, _MAX_FILES_TO_MEASURE)
    return bool(files) and all(
        total <= limit_bytes for total in accumulate(file.size() for file in files)
    )


def is_decoded_size_within(df: DataFrame, limit_bytes: int) -> bool:
    """Return whether ``df`` fits in ``limit_bytes`` once decoded. It must hold no more data than its Parquet source files.

    Repetitive data can compress by a factor of thousands. The footers give the value count but not the length of a
    repeated value, so the rows are measured unless even the worst-case size would fit.
    """
    footers = _read_footers(_get_input_files(df, _MAX_FOOTERS_TO_READ))
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    chunks = [
        row_group.column(i)
        for row_group in row_groups
        for i in range(row_group.num_columns)
    ]
    remaining_bytes = limit_bytes - _BYTES_PER_VALUE * sum(
        chunk.num_values for chunk in chunks
    )
    if not footers or remaining_bytes < 0:
        return False
    return (
        sum(map(_max_text_bytes, chunks)) <= remaining_bytes
        or measure_size_bytes(df) <= remaining_bytes
    )


def _max_text_bytes(chunk: pq.ColumnChunkMetaData) -> int:
    """Return an upper bound on decoded string bytes. In any encoding, no value exceeds the chunk's uncompressed size."""
    return (
        chunk.num_values * chunk.total_uncompressed_size
        if chunk.physical_type.endswith("BYTE_ARRAY")
        else 0
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Return the size of ``df`` serialized as JSON, plus per-row hash table overhead. Runs a Spark job."""
    return (
        df.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))) + _BYTES_PER_ROW)
        ).first()[0]
        or 0
    )


def get_min_task_count(df: DataFrame) -> int:
    """Return the minimum number of tasks a stage needs to fully utilize the cluster."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _read_footers(files: Sequence[Location]) -> list[pq.FileMetaData]:
    """Return the Parquet footers of ``files``, or an empty list if any file is not Parquet."""
    return (
        list(map(_read_footer, files))
        if all(file.path.endswith(".parquet") for file in files)
        else []
    )


def _read_footer(file: Location) -> pq.FileMetaData:
    """Read a Parquet footer. The file ends with the footer, a 4-byte footer length and a 4-byte magic number."""
    length_offset = file.size() - 8
    footer_length = int.from_bytes(file.read_bytes(length_offset)[:4], "little")
    return pq.read_metadata(BytesIO(file.read_bytes(length_offset - footer_length)))


def spread(
    df: DataFrame, busy_share: float = 0.25, like: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` across all cores before expensive parsing, if its scan would use at most ``busy_share`` of them.

    This only applies to Parquet tables with most of their bytes in a few row groups; large tables are never shuffled.
    For a streaming DataFrame, the decision is based on the table passed as ``like``.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    files = _get_input_files(df if like is None else like, _MAX_FOOTERS_TO_READ)
    sizes = [file.size() for file in files]

    def is_bottleneck(split_bytes: float) -> bool:
        return split_bytes * n_cores * busy_share >= sum(sizes) > _NEGLIGIBLE_BYTES

    large_files = [
        file for file, n_bytes in zip(files, sizes) if is_bottleneck(n_bytes)
    ]
    split_sizes = (
        _estimate_split_bytes(file.size(), footer)
        for file, footer in zip(large_files, _read_footers(large_files))
    )
    return df.repartition(n_cores) if any(map(is_bottleneck, split_sizes)) else df


def _estimate_split_bytes(n_bytes: int, footer: pq.FileMetaData) -> float:
    """Estimate the bytes per task when a Parquet file is split as finely as possible."""
    return n_bytes / max(1, min(footer.num_row_groups, 1 + n_bytes // _MIN_SPLIT_BYTES))


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a configuration table to the driver. Raises instead of truncating if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise CurationError(f"{description} has more than {limit} rows")
    return rows


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this needs no Python worker."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(constant(list(rows), f"array<struct<{schema}>>"))
    )
