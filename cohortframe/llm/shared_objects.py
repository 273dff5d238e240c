"""Share objects built on executors with all tasks through memory-mapped files.

Arrays are loaded zero-copy, so the workers on an executor share the same memory, which the operating system can page
out. Unlike broadcast variables, the objects never pass through the driver.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import GroupedData, SparkSession

from cohortframe.scaling.scratch import new_scratch_location
from cohortframe.sources.storage import LOCAL_ROOT


class SharedObjectStore:
    """Stores one object per group in the checkpoint directory, each created by calling ``build_fn`` in a task."""

    def __init__(
        self,
        spark: SparkSession,
        groups: GroupedData,
        build_fn: Callable[[pa.Table], object],
    ) -> None:
        scratch_dir = new_scratch_location(spark, "objects").direct()

        def build_and_write(group: pa.Table) -> pa.Table:
            filename = f"{uuid.uuid4().hex}.arrow"
            (scratch_dir / filename).write([_serialize(build_fn(group))])
            return pa.table({"name": [filename]})

        self._names = [
            filename
            for (filename,) in groups.applyInArrow(
                build_and_write, "name string"
            ).collect()
        ]
        self._mounted_at = (
            scratch_dir.path if scratch_dir.storage.root == LOCAL_ROOT else None
        )
        for filename in [] if self._mounted_at else self._names:
            spark.sparkContext.addFile((scratch_dir / filename).uri)

    def load(self) -> list:
        """Load the objects from within a task. Their arrays are read-only."""
        paths = (
            (
                f"{self._mounted_at}/{filename}"
                if self._mounted_at
                else SparkFiles.get(filename)
            )
            for filename in self._names
        )
        return [_deserialize(pa.memory_map(path)) for path in paths]


def _serialize(value: object) -> pa.Buffer:
    """Serialize ``value`` to a single-row Arrow IPC file.

    The pickle and each out-of-band buffer get their own column, so Arrow keeps them memory-aligned.
    """
    buffers: list[pickle.PickleBuffer] = []
    pickled = cloudpickle.dumps(value, protocol=5, buffer_callback=buffers.append)
    parts = [pickled, *(buffer.raw().tobytes() for buffer in buffers)]
    batch = pa.record_batch(
        {str(i): pa.array([part], pa.large_binary()) for i, part in enumerate(parts)}
    )
    with pa.ipc.new_file(sink := pa.BufferOutputStream(), batch.schema) as writer:
        writer.write(batch)
    return sink.getvalue()


def _deserialize(file: pa.MemoryMappedFile) -> object:
    columns = pa.ipc.open_file(file).get_batch(0).columns
    pickled, *buffers = (
        column.buffers()[2][: column.total_values_length] for column in columns
    )
    return pickle.loads(pickled, buffers=buffers)
