"""Insert and delete participants in sorted study tables without a full re-sort.

Each block of a sorted file covers a key range. Change requests are sorted together with each block's min and max
keys, which both verifies the block order and assigns each request to a block. A task then receives a block's
requests and reads the block from its file, so only the requests and a few rows per block are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortframe.functions.cells import null_if_missing
from cohortframe.model.dictionary import ID_COLUMN
from cohortframe.operators import roster
from cohortframe.operators.study import Study
from cohortframe.scaling.joins import bloom_filter_join
from cohortframe.scaling.scratch import materialize
from cohortframe.scaling.sizes import create_literal_df, get_min_task_count
from cohortframe.sources.sorted_lines import RANGE_ID, SortedLines, sort_with_tiebreaker
from cohortframe.sources.study_files import StudyFiles, line_sort_order, to_study_rows

# Skew threshold. Larger request sets are merged with their block in a distributed sort, at about the cost of the requests alone.
REQUESTS_PER_BLOCK = 200_000
BLOCKS_PER_TASK = 4


def merge_changes(
    files: StudyFiles,
    drops: DataFrame | None,
    new_rows_df: DataFrame | None,
    columns: Mapping[str, Column] | None = None,
) -> SortedLines | None:
    """Return the same lines as applying ``drop_participants``, appending ``new_rows_df``, normalizing and sorting.

    ``columns`` are derived from each row and stored alongside its line. Returns None if the blocks' key ranges
    overlap. Rows within a block do not need to be sorted.
    """
    empty_df = roster.to_additions(
        create_literal_df(files.rows.sparkSession, [], f"{ID_COLUMN} string")
    )
    drops = empty_df if drops is None else drops
    new_rows_df = (
        roster.build_new_rows(files.study, empty_df)
        if new_rows_df is None
        else new_rows_df
    )
    drops = materialize(
        drops.select(null_if_missing(F.col(ID_COLUMN)).alias(ID_COLUMN))
        .dropna()
        .distinct()
    )
    bounds_df = materialize(_bounds(files))
    events_df = materialize(
        _forward_fill_block(
            _union_by_name(
                bounds_df, _build_change_requests(files.study, drops, new_rows_df)
            )
        )
    )
    is_request = F.col("bounded").isNull()
    block_id = F.col("block")
    block_stats_df = events_df.groupBy(block_id).agg(
        F.bool_or(F.col("bounded") != block_id).alias("overlaps"),
        F.count_if(is_request).alias("n_requests"),
    )
    flagged_blocks = block_stats_df.where(
        F.col("overlaps") | (F.col("n_requests") > REQUESTS_PER_BLOCK)
    ).collect()
    if any(row["overlaps"] for row in flagged_blocks):
        return None

    def to_lines(df: DataFrame) -> DataFrame:
        study = files.study.with_rows(
            df.withColumns(columns or {}).withColumnRenamed("block", RANGE_ID)
        )
        return study.tidied(share=False).lines()

    requests_df = events_df.where(is_request)
    is_skewed = block_id.isin([row["block"] for row in flagged_blocks])
    # A delete is routed to the block where its ID's rows begin, but they may continue into blocks that start with that ID.
    spanning_drops_df = (
        bounds_df.where("is_first")
        .select(F.col("bounded").alias("block"), ID_COLUMN)
        .join(drops, ID_COLUMN, "left_semi")
    )
    block_requests_df = _union_by_name(
        requests_df.select(block_id, ID_COLUMN, "cells"), spanning_drops_df
    )
    merged_df = to_lines(
        _merge_blocks(files, block_requests_df, is_skewed)
    ).sortWithinPartitions(RANGE_ID, *line_sort_order())
    if flagged_blocks:
        retained_df = roster.drop_participants(
            files.study.with_rows(files.rows.where(is_skewed)), drops
        ).rows
        inserts_df = requests_df.where(is_skewed & F.col("cells").isNotNull()).select(
            retained_df.columns
        )
        merged_df = merged_df.union(
            sort_with_tiebreaker(
                to_lines(retained_df.union(inserts_df)), [RANGE_ID, *line_sort_order()]
            )
        )
    return SortedLines(merged_df)


def _union_by_name(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    return left_df.unionByName(right_df, allowMissingColumns=True)


def _sort_key(line: Column) -> Column:
    """Build a sort key matching a table's line order. A null line sorts before all lines with the same ID."""
    return F.struct(
        F.col(ID_COLUMN).isNull().alias("is_last"),
        ID_COLUMN,
        line.cast("string").alias("line"),
    ).alias("key")


def _filter_boundary_rows(rows: DataFrame) -> DataFrame:
    """Keep the rows with their block's first or last ID. Hash collisions may let a few other rows through."""
    id_sort_key = F.struct(F.col(ID_COLUMN).isNull(), ID_COLUMN)
    boundary_hash = F.xxhash64("block", ID_COLUMN).alias("edge")
    boundary_ids_df = rows.groupBy("block").agg(
        F.array(F.min(id_sort_key)[ID_COLUMN], F.max(id_sort_key)[ID_COLUMN]).alias(
            "ids"
        )
    )
    hashes_df = boundary_ids_df.select(
        "block", F.explode("ids").alias(ID_COLUMN)
    ).select(boundary_hash, F.lit(True).alias("is_edge"))
    flagged_df = bloom_filter_join(
        rows.select("*", boundary_hash), materialize(hashes_df.distinct()), ["edge"]
    )
    return flagged_df.where("is_edge").select(rows.columns)


def _bounds(files: StudyFiles) -> DataFrame:
    """Return the min and max ``key`` of each block, with the block ID in ``bounded``.

    Each table's first block also gets a null sentinel key that sorts before all others.
    """
    lines_df = (
        files.study.with_rows(_filter_boundary_rows(files.rows))
        .tidied(share=False)
        .lines()
    )
    min_max_df = lines_df.groupBy("table_name", F.col("block").alias("bounded")).agg(
        F.array(F.min(_sort_key(F.col("line"))), F.max(_sort_key(F.col("line")))).alias(
            "keys"
        )
    )
    keys_df = min_max_df.select(
        "table_name", "bounded", F.posexplode("keys").alias("end", "key")
    )
    first_block_ids = {
        block.table_name: block_id
        for block_id, block in reversed(list(enumerate(files.blocks)))
    }
    rows = [
        {"table_name": name, "bounded": block_id}
        for name, block_id in first_block_ids.items()
    ]
    sentinels_df = create_literal_df(
        lines_df.sparkSession, rows, "table_name string, bounded int"
    )
    return _union_by_name(
        keys_df.withColumns(
            {ID_COLUMN: F.col("key")[ID_COLUMN], "is_first": F.col("end") == 0}
        ).drop("end"),
        sentinels_df,
    )


def _build_change_requests(
    study: Study, drops: DataFrame, new_rows_df: DataFrame
) -> DataFrame:
    """Build each table's insert and delete requests with their sort ``key``. Deletes have null ``cells``."""
    inserts_df = (
        study.with_rows(new_rows_df)
        .tidied(share=False)
        .rows.select("*", _sort_key(study.line()))
    )
    table_name = F.explode(F.lit([table.name for table in study.tables])).alias(
        "table_name"
    )
    return _union_by_name(
        inserts_df, drops.select(table_name, ID_COLUMN, _sort_key(F.lit(None)))
    )


def _forward_fill_block(events_df: DataFrame) -> DataFrame:
    """Add ``block``, the highest block ID with a bound at or before the event's key.

    No window over the events spans more than one partition.
    """
    sort_cols = ["table_name", "key", F.asc_nulls_last("bounded")]
    repartitioned_df = events_df.withColumn(
        "piece", F.spark_partition_id()
    ).repartitionByRange(*sort_cols, "piece")
    partitioned_df = materialize(
        repartitioned_df.withColumn("piece", F.spark_partition_id())
    )
    prior_partitions_window = Window.orderBy("piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_max_df = partitioned_df.groupBy("piece").agg(
        F.max(F.max("bounded")).over(prior_partitions_window).alias("earlier")
    )
    running_window = (
        Window.partitionBy("piece")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_id = F.greatest("earlier", F.max("bounded").over(running_window))
    return (
        partitioned_df.join(F.broadcast(prior_max_df), "piece")
        .withColumn("block", block_id)
        .drop("piece", "earlier", "key")
    )


def _merge_blocks(
    files: StudyFiles, requests_df: DataFrame, is_skewed: Column
) -> DataFrame:
    """Apply deletes and inserts to each non-skewed block, keeping each block's rows in a single partition."""
    root, blocks = files.root.direct(), files.blocks
    headers = {table.name: table.header for table in files.study.tables}

    def merge_block(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block = blocks[key[0].as_py()]
        requests = pa.Table.from_batches(batches)
        dropped_ids = (
            requests.filter(requests["cells"].is_null())[ID_COLUMN]
            .drop_null()
            .combine_chunks()
        )

        def to_record_batch(cells: pa.Array) -> pa.RecordBatch:
            block_columns = {
                "table_name": pa.repeat(block.table_name, len(cells)),
                "block": pa.repeat(key[0], len(cells)),
            }
            return pa.record_batch(block_columns | {"cells": cells})

        for rows in block.rows(root, headers[block.table_name]):
            yield to_record_batch(
                rows.filter(pc.invert(pc.is_in(pc.list_element(rows, 0), dropped_ids)))
            )
        yield from map(to_record_batch, requests["cells"].drop_null().chunks)

    all_blocks_df = requests_df.sparkSession.range(len(blocks)).select(
        F.col("id").cast("int").alias("block")
    )
    merge_input_df = _union_by_name(
        requests_df.withColumn("cells", F.concat(F.array(ID_COLUMN), "cells")),
        all_blocks_df,
    ).where(~is_skewed)
    # Assign blocks round-robin to balance the tasks. Hash partitioning would give some tasks several times their share.
    grouped = merge_input_df.repartitionById(
        max(get_min_task_count(merge_input_df), len(blocks) // BLOCKS_PER_TASK), "block"
    ).groupBy("block")
    return to_study_rows(
        grouped.applyInArrow(
            merge_block, "table_name string, block int, cells array<string>"
        )
    )
