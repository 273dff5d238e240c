"""Resolve which metadata files apply to each data file under the layout standard's inheritance principle.

A metadata file applies if its entities are a subset of the data file's. Comparing all pairs in a folder is unnecessary
because the naming rules allow few name *shapes*, each a folder depth and a list of entity keys. Each data file
generates one candidate join key per compatible shape, and these keys are joined to the metadata files. Compatibility
is computed once per pair of shapes, not per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortframe.operators.standard_layout import LEGAL
from cohortframe.scaling.joins import stored_lookup_join
from cohortframe.scaling.scratch import materialize

METADATA_EXTENSIONS = (".json", ".bval", ".bvec")

_SHAPE_COLUMNS = ["suffix", "depth", "keys"]


def resolve_inherited_metadata(checked_paths: DataFrame) -> DataFrame:
    """Return each applicable ``metadata_path`` per ``data_path`` among the valid files from ``check_paths``.

    Within each ``extension``, ``precedence`` ranks the metadata files by folder, deepest first, and ``is_ambiguous``
    flags those that share a folder. A data file without metadata gets one row of nulls. A recording
    that is stored as a folder counts as one data file.
    """
    valid_files = checked_paths.where(
        (F.col("verdict") == LEGAL) & F.col("suffix").isNotNull()
    )
    is_metadata = F.col("extension").isin(*METADATA_EXTENSIONS)
    entity_keys = F.regexp_replace(F.array_join("entities", "_"), "-[^_]*+", "")
    valid_files = valid_files.withColumns(
        {"depth": F.size("folders"), "keys": entity_keys}
    )
    join_key = _build_join_key(F.col("folders"), F.col("entities"))
    metadata = valid_files.where(is_metadata).select(
        join_key, *_SHAPE_COLUMNS, F.col("path").alias("metadata_path"), "extension"
    )
    metadata = materialize(metadata)
    data_path = F.expr("substring_index(path, '/', depth + 2)").alias("data_path")
    data = valid_files.where(~is_metadata & F.col("datatype").isNotNull()).select(
        data_path, "folders", "entities", *_SHAPE_COLUMNS
    )
    data = materialize(data.dropDuplicates(["data_path"]))

    candidate_keys = materialize(_build_candidate_keys(data, metadata))
    matches = stored_lookup_join(
        candidate_keys, metadata.drop("suffix", "keys"), ["name"], "inner"
    ).drop("name")
    candidates = matches.unionByName(
        data.select("data_path"), allowMissingColumns=True
    ).repartition("data_path")
    precedence_window = Window.partitionBy("data_path", "extension").orderBy(
        F.desc("depth")
    )
    has_metadata = F.col("metadata_path").isNotNull()
    ranked = candidates.select(
        "data_path",
        "metadata_path",
        "extension",
        F.when(has_metadata, F.dense_rank().over(precedence_window)).alias(
            "precedence"
        ),
        F.when(
            has_metadata, F.count("*").over(precedence_window.rangeBetween(0, 0)) > 1
        ).alias("is_ambiguous"),
        F.count("metadata_path").over(Window.partitionBy("data_path")).alias("n_found"),
    )
    return ranked.where(has_metadata | (F.col("n_found") == 0)).drop("n_found")


def _build_join_key(folders: Column, entities: Column) -> Column:
    """Build a join key from a file's folders and name, omitting the extension and labels that repeat the folders."""
    return F.concat_ws("/", folders, F.concat_ws("_", entities, "suffix")).alias("name")


def _match_shapes(data: DataFrame, metadata: DataFrame) -> DataFrame:
    """Collect the compatible metadata shapes per data file shape as ``fits``, each a depth and entity positions."""
    metadata_shapes = (
        metadata.select(_SHAPE_COLUMNS)
        .distinct()
        .toDF("suffix", "their_depth", "their_keys")
    )
    data_keys, metadata_keys = (
        F.array_remove(F.split(column, "_"), "") for column in ("keys", "their_keys")
    )
    positions = F.transform(
        metadata_keys, lambda key: F.array_position(data_keys, key).cast("int")
    )
    shape_pairs = (
        data.select(_SHAPE_COLUMNS)
        .distinct()
        .join(metadata_shapes, "suffix")
        .withColumn("places", positions)
    )
    compatible_pairs = shape_pairs.where(
        (F.col("their_depth") <= F.col("depth")) & ~F.array_contains("places", 0)
    )
    return compatible_pairs.groupBy(_SHAPE_COLUMNS).agg(
        F.collect_list(F.struct("their_depth", "places")).alias("fits")
    )


def _build_candidate_keys(data: DataFrame, metadata: DataFrame) -> DataFrame:
    with_shapes = stored_lookup_join(
        data, materialize(_match_shapes(data, metadata)), _SHAPE_COLUMNS, "inner"
    )
    shared_entities = F.transform(
        "places", lambda position: F.element_at("entities", position)
    )
    exploded = with_shapes.select(
        "data_path", "folders", "entities", "suffix", F.inline("fits")
    )
    return exploded.select(
        "data_path",
        _build_join_key(F.slice("folders", 1, F.col("their_depth")), shared_entities),
    )
