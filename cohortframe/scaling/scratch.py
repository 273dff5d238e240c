"""Intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cohortframe.sources.location import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The tables written so far in the innermost ``temporary_tables`` block.
_temp_tables: ContextVar[list[Location]] = ContextVar("temporary_tables")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def new_scratch_location(spark: SparkSession, purpose: str) -> Location:
    """Return a unique location under the session's checkpoint directory. Nothing is created until it is written to."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return (
        Location.of(spark, checkpoint_dir) / f"cohortframe-{sc.applicationId}"
    ).new_child(purpose)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and return a DataFrame that reads the copy.

    Unlike a cache, the copy survives executor loss. It also gives downstream steps column pruning and a known size.
    """
    return _copy(rows, _temp_tables.get([]))


def _copy(rows: DataFrame, written: list[Location]) -> DataFrame:
    spark = rows.sparkSession
    folder = new_scratch_location(spark, "table")
    rows.write.parquet(folder.uri)
    written.append(folder)
    return spark.read.schema(rows.schema).parquet(folder.pattern)


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete only the intermediate tables that were written inside the block.

    A result may still depend on those tables. Consume or save it before leaving the block, or pass it to the yielded
    function, which materializes it in the enclosing scope.
    """
    outer_tables: list[Location] = _temp_tables.get([])
    written: list[Location] = []
    token = _temp_tables.set(written)
    try:
        yield lambda rows: _copy(rows, outer_tables)
    finally:
        _temp_tables.reset(token)
        for folder in written:
            folder.storage.remove_folder(folder.path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete each action's shuffle files when it finishes instead of waiting for garbage collection.

    A job that materializes every step then only needs enough local disk for its largest step, not for all of them.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
