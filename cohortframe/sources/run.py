"""Manage the output directory of a resumable batch job run."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cohortframe.scaling.scratch import new_scratch_location
from cohortframe.sources.commits import commit, is_committed
from cohortframe.sources.location import Location

log = logging.getLogger(__name__)

# The layout rules allow any file at these paths, so they never make an output directory fail validation.
REPORTS_DIR = "derivatives/reports"
_STARTED_MARKER = "derivatives/run/started.json"
_FINISHED_PATH = "derivatives/run/finished"
_INPUT_VERSIONS_PATH = "derivatives/run/inputs"
_MAX_BACKGROUND_STEPS = 8


@contextmanager
def open_run(
    spark: SparkSession, job: str, output_dir: str | None, **settings: object
) -> Iterator[Run]:
    """Start or resume a run, and mark it as finished once the ``with`` block and all its reports have succeeded.

    A job never modifies its input or overwrites another run's output: the directory must be new, or contain an
    unfinished run of the same job with the same settings. Without ``output_dir``, outputs go to a new directory
    under ``spark.checkpoint.dir``. Staging files and stage checkpoints are kept in a sibling directory named
    ``<output>.run-<id>``, so that intermediate data is never published with the output.
    """
    root = (
        Location.of(spark, output_dir)
        if output_dir
        else new_scratch_location(spark, job)
    )
    run_config = json.loads(json.dumps({"job": job, **settings}, default=str))
    if not root.exists():
        run_metadata = {"id": uuid.uuid4().hex, "identity": run_config}
        temp_dir = _get_state_folder(root, run_metadata) / "output"
        (temp_dir / _STARTED_MARKER).write([json.dumps(run_metadata).encode()])
        temp_dir.move_to(root)
    elif not is_unfinished(root):
        raise FileExistsError(f"{root.uri} exists and is not an unfinished run")
    elif (run_metadata := json.loads((root / _STARTED_MARKER).read_text())).get(
        "identity"
    ) != run_config:
        raise FileExistsError(
            f"{root.uri} holds no run of {job} with the same settings, or a file has since changed"
        )
    log.info("%s writes to %s", job, root.uri)
    with Run(spark, root, _get_state_folder(root, run_metadata)) as run:
        yield run
    run.text(_FINISHED_PATH, "")


def _get_state_folder(root: Location, run_metadata: dict) -> Location:
    return root.with_suffix(f".run-{run_metadata['id']}")


def is_unfinished(run_dir: Location) -> bool:
    """Return whether the directory contains a run that started but did not finish."""
    return (run_dir / _STARTED_MARKER).exists() and not (
        run_dir / _FINISHED_PATH
    ).exists()


class Run:
    """Writes a job's outputs. Exiting its ``with`` block waits for all background steps.

    Each output is written to a staging directory and then moved into place. A resumed run skips complete outputs
    and rewrites any table left partially written by an interruption.
    """

    def __init__(
        self, spark: SparkSession, root: Location, state_dir: Location
    ) -> None:
        self.spark = spark
        self.root = root
        self.staging = state_dir / "staging"
        self.state = state_dir
        self._pool = ThreadPoolExecutor(_MAX_BACKGROUND_STEPS)
        self._side_steps: list[Future] = []

    def __enter__(self) -> Run:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        self._pool.shutdown()
        if exc_type is None:
            for future in self._side_steps:
                future.result()

    def pinned_inputs(self) -> list[str]:
        """Return the names of the inputs read so far by any attempt of this run."""
        versions_dir = self.root / _INPUT_VERSIONS_PATH
        names = (
            (entry.name for entry in versions_dir.entries())
            if versions_dir.exists()
            else ()
        )
        return [name.removesuffix(".txt") for name in names if name.endswith(".txt")]

    def pin_input(self, name: str, version: str) -> None:
        """Record an input's version before it is processed. Raise if an earlier attempt recorded a different one."""
        self.text(version_path := f"{_INPUT_VERSIONS_PATH}/{name}.txt", version)
        if (self.root / version_path).read_text() != version:
            raise FileExistsError(
                f"{self.root.uri} was begun from {name}, which has since changed; a run resumes only on the same input"
            )

    def at(self, root: Location) -> Run:
        """Return a ``Run`` that shares this run's state directory but writes to ``root``."""
        return Run(self.spark, root, self.state)

    def beside(self, purpose: str) -> Location:
        """Return this run's sibling directory ``<output>.<purpose>-<id>``, for data not to be published with the output."""
        return self.root.with_suffix(f".{purpose}-{self.state.path.rpartition('-')[2]}")

    def meanwhile(self, step: Callable[[], object]) -> Future:
        """Run a step in a background thread so that it can use cores the main pipeline leaves idle."""
        future = self._pool.submit(
            copy_context().run, inheritable_thread_target(self.spark)(step)
        )
        self._side_steps.append(future)
        return future

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``<name>.parquet`` unless an earlier attempt did, and return the stored table."""
        return self._store(self.root / f"{name}.parquet", df, partition_by)

    def _store(
        self, target: Location, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        if not is_committed(target):
            temp_dir = self.staging.new_child("table")
            df.write.parquet(temp_dir.uri, partitionBy=list(partition_by))
            commit(temp_dir, target)
        return self.spark.read.schema(df.schema).parquet(target.pattern)

    def report(self, name: str, df: DataFrame) -> None:
        """Write a table of findings or quarantined input to the run's reports directory in the background."""
        self.meanwhile(partial(self.table, f"{REPORTS_DIR}/{name}", df))

    def text(self, name: str, content: str) -> None:
        """Write a small text file unless an earlier attempt did."""
        if not (self.root / name).exists():
            (self.root / name).publish_text(content, self.staging)

    def json(self, name: str, content: object) -> None:
        """Write a small JSON file unless an earlier attempt did."""
        self.text(name, json.dumps(content, indent=4, ensure_ascii=False) + "\n")

    def stage(self, name: str, stage_fn: Callable[[Run], DataFrame]) -> DataFrame:
        """Run ``stage_fn``, wait for its reports and checkpoint its result. A resumed run only reads the checkpoint."""
        checkpoint = self.state / f"{name}.parquet"
        if is_committed(checkpoint):
            return self.spark.read.parquet(checkpoint.pattern)
        with self.at(self.root) as stage_run:
            result_df = stage_fn(stage_run)
        return self._store(checkpoint, result_df)
