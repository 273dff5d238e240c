"""Find and read the labs' raw questionnaire files, which are stored outside any table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.operators.intake import QUESTIONNAIRE_FILE
from cohortframe.scaling.sizes import create_literal_df
from cohortframe.sources.location import Location
from cohortframe.sources.tree import list_files
from cohortframe.sources.tsv_blocks import read_blocks


def find_questionnaire_files(spark: SparkSession, root: Location) -> DataFrame:
    """The listing of one file of any name, or of every ``sourcedata/questionnaires.tsv`` below a folder."""
    if root.is_folder():
        return list_files(spark, root.uri).where(
            F.col("is_file") & F.col("path").endswith(f"/{QUESTIONNAIRE_FILE}")
        )
    if (file_status := root.storage.status(root.path)) is None:
        raise FileNotFoundError(root.uri)
    modified_at = datetime(1970, 1, 1) + timedelta(
        microseconds=file_status.modified_micros
    )
    row = {
        "path": "",
        "is_file": True,
        "size_bytes": file_status.size_bytes,
        "modified_at": modified_at.isoformat(),
    }
    return create_literal_df(
        spark,
        [row],
        "path string, is_file boolean, size_bytes bigint, modified_at timestamp_ntz",
    )


def read_questionnaire_files(
    files_df: DataFrame, root: Location, lab: str | None = None
) -> DataFrame:
    """Read the listed files in blocks.

    All files are assigned to ``lab`` if it is given. Otherwise, each file's lab code is the name of the directory
    containing its ``sourcedata`` directory. ``file_id`` is the hash of the path relative to ``root``, and
    ``received_at`` is the file's modification time.
    """
    lab_from_path = F.try_element_at(
        F.split(F.concat(F.lit(root.path), "path"), "/"), F.lit(-3)
    )
    metadata_df = files_df.select(
        F.xxhash64("path").alias("file_id"),
        (lab_from_path if lab is None else F.lit(lab)).alias("lab"),
        F.lit(QUESTIONNAIRE_FILE).alias("file_name"),
        F.col("modified_at").alias("received_at"),
        "path",
        "size_bytes",
    )
    return read_blocks(metadata_df, root).drop("size_bytes")
