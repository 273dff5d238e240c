"""Run a job's streaming queries and store their checkpoints alongside their tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortframe.scaling.scratch import is_local, new_scratch_location, temporary_tables
from cohortframe.sources.commits import commit, is_committed
from cohortframe.sources.location import Location
from cohortframe.streaming.pages import PagedStateSpec
from cohortframe.streaming.tables import VersionedTable

Sink = Callable[[DataFrame, int], object]

POLL_INTERVAL = "5 seconds"

# Queries copy the session config at startup, so jobs in different threads must start one at a time.
_QUERY_START_LOCK = Lock()
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count adds a read before every write and is only used for progress metrics.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamFolder:
    """The directory for a streaming job's tables and checkpoints. Reusing the directory resumes the job.

    Without ``output_dir``, the job starts from scratch in a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        output_dir: str | None,
        follow: bool = False,
    ) -> None:
        self._spark = spark
        self._follow = follow
        self._feeders: dict[str, tuple[DataFrame, Sink]] = {}
        self._trigger = (
            {"processingTime": POLL_INTERVAL} if follow else {"availableNow": True}
        )
        self._root = (
            Location.of(spark, output_dir)
            if output_dir
            else new_scratch_location(spark, job)
        )
        self._checkpoints = self._root / "checkpoints" / job

    def table(
        self, name: str, schema: StructType, keys: Sequence[str] = ()
    ) -> VersionedTable:
        """Return the job's output table called ``name``."""
        return VersionedTable(self._spark, self._root / name, schema, keys)

    def opening_rows(self, name: str, rows: DataFrame) -> DataFrame:
        """Snapshot ``rows`` on the job's first run and return a stream that emits only that snapshot."""
        snapshot_dir = self._root / name
        if not is_committed(snapshot_dir):
            staging_dir = (self._root / "drafts").new_child(name)
            rows.write.parquet(staging_dir.uri)
            commit(staging_dir, snapshot_dir)
        return self._spark.readStream.schema(rows.schema).parquet(snapshot_dir.pattern)

    def paged(self, name: str, spec: PagedStateSpec, changes: DataFrame) -> DataFrame:
        """Return a stream of the pages affected by ``changes``.

        Registers an upstream query, run by ``catch_up``, that writes page assignments to the directory ``name``.
        """
        assignments_dir = self._root / name
        self._feeders[name] = changes, lambda batch_df, _: spec.deal(
            batch_df
        ).write.mode("append").parquet(assignments_dir.uri)
        assignments = self._spark.readStream.schema(spec.dealt_schema(changes)).parquet(
            f"{assignments_dir.pattern}/part-*"
        )
        return spec.gather(assignments)

    def catch_up(self, **flows: tuple[DataFrame, Sink]) -> None:
        """Write each named stream's new and updated rows to its sink until the input is exhausted or the job is stopped."""
        for concurrent_flows in (
            [self._feeders | flows] if self._follow else [self._feeders, flows]
        ):
            self._run(concurrent_flows)

    def _run(self, flows: dict[str, tuple[DataFrame, Sink]]) -> None:
        queries = []
        try:
            with _QUERY_START_LOCK, _use_rocksdb_state_store(self._spark):
                for name, (stream, sink) in flows.items():
                    queries.append(self._start(name, stream, sink))
            # Poll the queries in turn so that a failure in one surfaces even if another never terminates.
            running = queries
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()

    def maintain(self, name: str, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Run a query that upserts a streaming aggregate into the table ``name``, then return the table's contents."""
        table = self.table(name, updates.schema, keys)
        self.catch_up(**{name: (updates, table.write)})
        return table.read()

    def _start(self, name: str, stream: DataFrame, sink: Sink) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_tables():
                sink(batch_df, batch_id)

        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .trigger(**self._trigger)
        )
        return writer.option(
            "checkpointLocation", (self._checkpoints / name).uri
        ).start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable the RocksDB state store, unless the session already configures a provider.

    Late rows must never be dropped, so there is no watermark to bound the state, and it may not fit in memory.
    """
    settings = dict(_STATE_STORE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and a single machine gains nothing from the default of 200.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
