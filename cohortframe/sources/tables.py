"""Read the study's Parquet tables. Each is a file or directory named ``<table>.parquet`` in one data directory."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.model.dictionary import ID_COLUMN, ROSTER, SCORES
from cohortframe.model.instruments import ITEM_COLUMNS
from cohortframe.model.standard import NamingRule
from cohortframe.model.template import Template
from cohortframe.scaling.sizes import MEGABYTE, collect_bounded, spread
from cohortframe.sources.location import Location, escape_glob

# Config tables are embedded in the query plan, so tables with more rows than this are rejected.
MAX_CONFIG_ROWS = 10_000

# Input bytes per core in each micro-batch. This also limits how many rows a hot key can send to one stateful task.
BATCH_BYTES_PER_CORE = 64 * MEGABYTE


def _string_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


SCHEMAS = {
    "labs": _string_columns_ddl(
        "lab",
        "replication",
        "institution",
        "bisbas_order",
        "bfi_order",
        "panas_order",
        "stai_order",
    ),
    "responses": (
        "response_id bigint, export_id bigint, lab string, participant_id string, submitted_at timestamp_ntz, "
        f"received_at timestamp_ntz, {_string_columns_ddl(*ITEM_COLUMNS, 'remark')}"
    ),
    "participants": _string_columns_ddl(ID_COLUMN, *ROSTER.columns),
    "phenotypes": _string_columns_ddl(ID_COLUMN, "table_name", *SCORES),
    "roster_changes": (
        "change_id bigint, participant_id string, change_type string, requested_at timestamp_ntz, "
        "received_at timestamp_ntz, cells array<struct<name: string, text: string>>"
    ),
    "tsv_files": "file_id bigint, lab string, file_name string, received_at timestamp_ntz, body string",
    "sidecars": "path string, lab string, uploaded_at timestamp_ntz, doc string",
    "sidecar_overrides": (
        "override_id bigint, participant_id string, task string, key_name string, value_json string, "
        "issued_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "sidecar_template": "key_name string, key_no int, default_text string",
    "file_manifest": (
        "path string, is_file boolean, lab string, size_bytes bigint, checksum string, modified_at timestamp_ntz, "
        "uploaded_at timestamp_ntz"
    ),
    "item_map": "item string, item_order string, common_no int",
    "lab_languages": _string_columns_ddl("lab", "language"),
    "modality_manifest": "path string, is_file boolean, lab string, uploaded_at timestamp_ntz",
    "layout_rules": (
        "rule_name string, datatype string, suffixes array<string>, extensions array<string>, "
        "inherited array<string>, entities array<string>, required array<string>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, so a missing column is an error instead of all null."""
    try:
        return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(
                f"there is no table {name} in {data_dir}"
            ) from error
        raise


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream with its declared schema. New files in a table directory are picked up on arrival."""
    table = Location.of(spark, data_dir) / f"{name}.parquet"
    if not table.exists():
        raise FileNotFoundError(table.uri)
    batch_bytes = spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    if table.is_folder():
        return reader.parquet(table.pattern)
    # The streaming file source requires a directory or a glob, so use a glob that matches only this file.
    stream = reader.parquet(f"{escape_glob(str(data_dir))}/{{{name}.parquet}}")
    if name != "responses":
        return stream
    return spread(stream, like=spark.read.schema(SCHEMAS[name]).parquet(table.pattern))


def to_template(df: DataFrame) -> Template:
    """Collect the ``sidecar_template`` table. It is configuration, so it is embedded in the plan instead of joined."""
    rows = collect_bounded(df, MAX_CONFIG_ROWS, "the sidecar template")
    sorted_rows = sorted(rows, key=lambda row: (row["key_no"], row["key_name"]))
    return Template({row["key_name"]: row["default_text"] for row in sorted_rows})


def to_naming_rules(df: DataFrame) -> list[NamingRule]:
    """Collect the ``layout_rules`` config table as naming rules, dropping null elements from its arrays."""
    datatype, *array_columns = NamingRule._fields
    rules_df = df.select(datatype, *map(F.array_compact, array_columns))
    return [
        NamingRule(*row)
        for row in collect_bounded(
            rules_df, MAX_CONFIG_ROWS, "the table of layout rules"
        )
    ]
