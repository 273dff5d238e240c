"""Connected components for graphs of arbitrary diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.scaling.joins import lookup_join
from cohortframe.scaling.scratch import materialize, temporary_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the (``node``, ``parent``) edge list to ``root``, the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al. 2014) until every node points directly to its root.
    This takes a logarithmic number of iterations, even for a single long chain.
    """
    oriented_cols = [
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    ]
    with temporary_tables() as materialize_result:
        edges = materialize(
            edges.where(F.col("node") != F.col("parent"))
            .select(*oriented_cols)
            .distinct()
        )
        while not _is_star_forest(edges):
            edges = materialize(_small_star(materialize(_large_star(edges))))
        roots_df = edges.select(F.col("parent").alias("node"), "parent").distinct()
        return materialize_result(
            edges.union(roots_df).withColumnRenamed("parent", "root")
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood.

    A root is adjacent to its entire component, which skews the join. Both sides are materialized so that adaptive
    query execution can split the skewed key.
    """
    min_neighbour_df = materialize(
        edges.groupBy(F.col("node").alias("hub")).agg(F.min("parent").alias("smallest"))
    )
    joined_df = edges.withColumnRenamed("parent", "hub").join(
        min_neighbour_df, "hub", "left"
    )
    return joined_df.select("node", F.coalesce("smallest", "hub").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(
        edges,
        edges.groupBy("node").agg(F.min("parent").alias("smallest")),
        ["node"],
        "inner",
    )
    source_node = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined_df.select(
        source_node.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints_df = edges.select(
        F.posexplode(F.array("node", "parent")).alias("end", "node")
    )
    is_unconverged = F.bool_or(F.col("end") == 0) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_unconverged.alias("is_unsettled"))
        .where("is_unsettled")
        .count()
        == 0
    )
