"""Parquet tables with exactly-once appends and upserts from micro-batches."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortframe.scaling.sizes import create_literal_df
from cohortframe.sources.commits import commit, is_committed
from cohortframe.sources.location import Location

VERSIONS_PER_SNAPSHOT = 16

_CHANGES = "changes"
_SNAPSHOT = "snapshot"
_METADATA_FILE = "table.json"


def read_stream_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a streaming job's output table. Safe to call while the job is running."""
    folder = Location.of(spark, path)
    metadata = json.loads((folder / _METADATA_FILE).read_text())
    return VersionedTable(
        spark, folder, StructType.fromJson(metadata["schema"]), metadata["keys"]
    ).read()


class VersionedTable:
    """A table with one directory per micro-batch, each committed once complete, so batch replays are idempotent.

    With ``keys``, a version holds the new state of the keys it updates and ``read`` returns the latest row per key
    (merge-on-read). Write cost therefore depends only on the batch size. Periodic snapshots keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        schema: StructType,
        keys: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._drafts = folder / "drafts"
        self._schema = schema.toNullable()
        self._keys = list(keys)

    def write(self, rows: DataFrame, version: int) -> DataFrame:
        """Write a version and return the rows committed for it. ``rows`` must have at most one row per key."""
        if not (metadata_file := self._folder / _METADATA_FILE).exists():
            metadata_json = json.dumps(
                {"schema": self._schema.jsonValue(), "keys": self._keys}
            )
            metadata_file.publish_text(metadata_json, self._drafts)
        name = self._publish(rows, version, _CHANGES)
        if self._keys and len(self._current_folders()) > VERSIONS_PER_SNAPSHOT:
            self._publish(self.read(), version, _SNAPSHOT)
        return self._read_folders([name]).drop("_version")

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._current_folders())

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        names = self._current_folders()
        rows = self._read_folders(names)
        if not self._keys or len(names) <= 1:
            return rows.drop("_version")
        latest = F.max_by(F.struct(*self._schema.names), "_version").alias("latest")
        return rows.groupBy(*self._keys).agg(latest).select("latest.*")

    def _publish(self, rows: DataFrame, version: int, kind: str) -> str:
        # A replayed batch must still be computed, because that is what commits the query's state.
        name = f"{version:010}-{kind}"
        staging_dir = self._drafts.new_child(kind)
        rows.select(
            *self._schema.names, F.lit(version).cast("bigint").alias("_version")
        ).write.parquet(staging_dir.uri)
        if not is_committed(self._folder / name):
            commit(staging_dir, self._folder / name)
        return name

    def _current_folders(self) -> list[str]:
        """Return the directory names of the latest snapshot, if any, and all later changes."""
        entries = self._folder.entries() if self._folder.exists() else ()
        names = sorted(
            entry.name
            for entry in entries
            if entry.name.endswith((_CHANGES, _SNAPSHOT))
        )
        # Versions are written sequentially, so only the last one can be incomplete.
        if names and not is_committed(self._folder / names[-1]):
            names.pop()
        return names[
            max(
                (index for index, name in enumerate(names) if name.endswith(_SNAPSHOT)),
                default=0,
            ) :
        ]

    def _read_folders(self, names: Sequence[str]) -> DataFrame:
        schema = f"{self._schema.toDDL()}, _version bigint"
        if not names:
            return create_literal_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(
            *((self._folder / name).pattern for name in names)
        )
