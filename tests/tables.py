"""Helpers for building small input tables. All participants, labs and files in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from cohortframe.model.dictionary import PHENOTYPE_TABLES, ROSTER
from cohortframe.model.instruments import ITEM_COLUMNS
from cohortframe.sources.tables import SCHEMAS

NOON = datetime(2024, 3, 30, 12)
LAB = {
    "lab": "AAA",
    "bisbas_order": "general",
    "bfi_order": "",
    "panas_order": "en-1",
    "stai_order": "en-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array": pa.list_(pa.struct({"name": pa.string(), "text": pa.string()})),
}
_LOW_LIMITS = {
    "scaling.joins.BROADCAST_BYTES": 0,
    "scaling.joins.UNSALTED_BYTES": 0,
    "scaling.joins.HOT_KEY_ROWS": 3,
    "scaling.joins.HOT_KEYS_PER_TASK": 1000,
    "scaling.joins.PROBE_SHARE": 1.0,
    "scaling.joins.TILE_ROWS": 3,
    "operators.bootstrap.VALUES_PER_CHUNK": 5,
    "operators.deliveries.ROWS_PER_BLOCK": 2,
    "operators.double_entry.CROWDED_BUCKET": 3,
    "sources.joined_files.PART_BYTES": 500,
    "sources.sorted_lines.ONE_PIECE_BYTES": 0,
    "sources.tree.ENTRIES_PER_PAGE": 3,
    "sources.tree.ENTRIES_PER_TASK": 2,
    "sources.tsv_blocks.BLOCK_BYTES": 300,
}


@contextmanager
def force_large_plans() -> Iterator[None]:
    """Lower all size thresholds so that small inputs trigger salting, tiling, chunking and multipart writes."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        for name, limit in _LOW_LIMITS.items():
            monkeypatch.setattr(f"cohortframe.{name}", limit)
        yield


def many_partitions(spark: SparkSession) -> SparkSession:
    """Return a session that keeps even small inputs spread across multiple partitions and files."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "11")
    session.conf.set("spark.sql.files.maxRecordsPerFile", "20")
    return session


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema. Columns omitted from a row are null."""
    fields = (
        field.split()
        for field in SCHEMAS[table_name].partition("<struct")[0].split(", ")
    )
    return pa.Table.from_pylist(
        list(rows), pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in fields})
    )


def write_tables(directory: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every declared table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def write_files(root: Path, files: Mapping[str, str | None]) -> str:
    """Create a directory tree. A path whose content is None becomes an empty directory."""
    for name, content in files.items():
        path = root / name.lstrip("/")
        (path if content is None else path.parent).mkdir(parents=True, exist_ok=True)
        if content is not None:
            path.write_bytes(content.encode())
    return str(root)


def report(output_dir: Path, name: str) -> list[dict]:
    """Read the rows of the named report from a run's output directory."""
    return pq.read_table(
        output_dir / "derivatives" / "reports" / f"{name}.parquet"
    ).to_pylist()


def sheet(response_id: int, **values: object) -> dict:
    """Build a response row from ``LAB`` with every item answered 1, unless overridden by ``values``."""
    metadata = {
        "export_id": 1,
        "lab": "AAA",
        "participant_id": f"sub-AAA{response_id}",
        "submitted_at": NOON,
    }
    return (
        {"response_id": response_id, "received_at": NOON}
        | metadata
        | dict.fromkeys(ITEM_COLUMNS, "1")
        | values
    )


def make_template_rows(defaults: Mapping[str, str]) -> list[dict]:
    """Build sidecar template rows, reversed so that the correct order can only come from ``key_no``."""
    rows = [
        {"key_name": key, "key_no": key_no, "default_text": defaults[key]}
        for key_no, key in enumerate(defaults)
    ]
    return rows[::-1]


def manifest_row(path: str, **values: object) -> dict:
    """Build a manifest row for a one-byte file, unless overridden by ``values``."""
    return {
        "path": path,
        "is_file": True,
        "lab": "AAA",
        "size_bytes": 1,
        "uploaded_at": NOON,
    } | values


def study_tables(participants: Sequence[Mapping[str, object]]) -> dict[str, list[dict]]:
    """Build roster and phenotype rows from one column-to-value mapping per participant. IDs are numbered from 0."""

    def make_row(
        index: int, participant: Mapping[str, object], columns: Sequence[str]
    ) -> dict:
        cells = {
            name: str(participant[name])
            for name in columns
            if participant.get(name) is not None
        }
        return {"participant_id": f"sub-{index:05}"} | cells

    return {
        "participants": [
            make_row(index, participant, ROSTER.columns)
            for index, participant in enumerate(participants)
        ],
        "phenotypes": [
            make_row(index, participant, table.columns) | {"table_name": table.name}
            for index, participant in enumerate(participants)
            for table in PHENOTYPE_TABLES
        ],
    }


def make_sidecar_path(participant_no: int) -> str:
    """Return the path of the given participant's resting-state sidecar."""
    return f"/sub-AAA{participant_no}/eeg/sub-AAA{participant_no}_task-rest_eeg.json"


def sidecar(participant_no: int, doc: str | None) -> dict:
    """Build the resting-state sidecar row for the given participant."""
    return {
        "path": make_sidecar_path(participant_no),
        "lab": "AAA",
        "uploaded_at": NOON,
        "doc": doc,
    }


def override(
    override_id: int, participant_no: int, key_name: str, value_json: str
) -> dict:
    """Build an override row for ``sidecar(participant_no)``."""
    target = {
        "participant_id": f"sub-AAA{participant_no}",
        "task": "rest",
        "key_name": key_name,
    }
    return {
        "override_id": override_id,
        "value_json": value_json,
        "issued_at": NOON,
        "received_at": NOON,
    } | target
