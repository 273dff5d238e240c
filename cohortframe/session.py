"""A SparkSession builder with defaults tuned for these jobs. The jobs also run on any existing session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from cohortframe.scaling.scratch import is_local

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_PARTITIONS_PER_CORE = 3
_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression dominates the runtime of small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds JARs to its session, and per-session class loaders cause the same generated code to be recompiled.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master, memory and ``spark.checkpoint.dir`` come from the deployment.

    Unless the deployment has chosen the number of shuffle partitions, it follows the number of cores.
    """
    spark = (
        SparkSession.builder.appName("cohortframe")
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    if spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        # On a cluster, the executors may not have started yet, so never go below Spark's default.
        min_partitions = (
            1 if is_local(spark) else int(spark.conf.get(_SHUFFLE_PARTITIONS))
        )
        spark.conf.set(
            _SHUFFLE_PARTITIONS,
            max(
                min_partitions,
                spark.sparkContext.defaultParallelism * _PARTITIONS_PER_CORE,
            ),
        )
    return spark
