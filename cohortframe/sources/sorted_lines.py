"""Produce both line numbers and ordered text files from a single distributed sort."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.expressions import constant
from cohortframe.scaling.joins import stored_lookup_join
from cohortframe.scaling.scratch import materialize
from cohortframe.scaling.sizes import MEGABYTE
from cohortframe.sources.commits import commit, is_committed
from cohortframe.sources.joined_files import concatenate_files
from cohortframe.sources.location import Location

PARTS_SETTING = "spark.cohortframe.tablesAsParts"

# Column that orders independently sorted ranges of lines.
RANGE_ID = "_stretch"

# Tables totaling at most this many bytes are written by a single task, so no concatenation is needed.
ONE_PIECE_BYTES = 16 * MEGABYTE

# Number of low bits in which monotonically_increasing_id stores the row number within a partition.
_ROW_BITS = 33


class TextFile(NamedTuple):
    """A table's file path, relative to the output root, and its header line."""

    name: str
    header: str


def sort_with_tiebreaker(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort by ``order``, breaking ties by source partition ID so that skewed keys are spread across tasks."""
    return (
        rows.withColumn("_source", F.spark_partition_id())
        .orderBy(*order, "_source")
        .drop("_source")
    )


class SortedLines:
    """Rows with ``table_name`` and ``line`` columns, materialized with their sort position in ``_place``.

    Without ``order``, the rows must already be sorted by ``RANGE_ID``, then partition, then position in the partition.
    Only summary statistics per table, range and partition are collected to the driver.
    """

    def __init__(
        self, rows: DataFrame, order: Sequence[Column | str] | None = None
    ) -> None:
        self._columns = rows.drop(RANGE_ID).columns
        if order is not None:
            rows = sort_with_tiebreaker(rows, ["table_name", *order]).withColumn(
                RANGE_ID, F.lit(0)
            )
        self._stored = materialize(
            rows.withColumn("_place", F.monotonically_increasing_id())
        )
        self._partition = F.shiftright("_place", _ROW_BITS).cast("int")
        part_stats_df = self._stored.groupBy(
            "table_name", RANGE_ID, self._partition.alias("partition")
        ).agg(
            F.min("_place").alias("first_place"),
            F.count("*").alias("n_lines"),
            F.sum(F.octet_length("line") + 1).alias("n_bytes"),
        )
        self._parts = sorted(
            part_stats_df.collect(),
            key=lambda part: (part[RANGE_ID], part["first_place"]),
        )
        self._first_places = {
            part["table_name"]: part["first_place"] for part in reversed(self._parts)
        }

    @property
    def rows(self) -> DataFrame:
        """The materialized rows."""
        return self._stored.select(*self._columns)

    @property
    def n_lines(self) -> int:
        """The total row count across all tables."""
        return sum(part["n_lines"] for part in self._parts)

    def numbered(self, output_col: str) -> DataFrame:
        """Return the materialized rows with their 1-based row number within each table in ``output_col``."""
        # A range's lines are contiguous within a partition, so a single offset converts their positions to global ranks.
        offsets = defaultdict(dict)
        first_ranks = {}
        cumulative_count = 0
        for part in self._parts:
            offsets[part[RANGE_ID]].setdefault(
                part["partition"], cumulative_count - part["first_place"]
            )
            first_ranks.setdefault(part["table_name"], cumulative_count)
            cumulative_count += part["n_lines"]

        def build_offset_entry(partition_offsets: Mapping[int, int]) -> dict:
            partitions = range(
                min(partition_offsets, default=0), max(partition_offsets, default=0) + 1
            )
            return {
                "first_partition": partitions[0],
                "shifts": list(map(partition_offsets.get, partitions)),
            }

        offset_entries = [
            build_offset_entry(offsets[range_id])
            for range_id in range(max(offsets, default=0) + 1)
        ]
        range_offsets = F.get(
            constant(
                offset_entries,
                "array<struct<first_partition:int,shifts:array<bigint>>>",
            ),
            RANGE_ID,
        )
        rank = F.col("_place") + F.get(
            range_offsets["shifts"], self._partition - range_offsets["first_partition"]
        )
        row_number = (
            rank - constant(first_ranks, "map<string,bigint>")[F.col("table_name")] + 1
        )
        return self._stored.select(*self._columns, row_number.alias(output_col))

    def write(
        self, files: Mapping[str, TextFile], root: Location, staging_dir: Location
    ) -> None:
        """Write each table in ``files`` as one text file, skipping those already written. Empty tables get only a header.

        Each task writes the materialized lines that it reads, with no further shuffle. ``concatenate_files`` then
        combines the part files into one object, so the output is the same regardless of data size or storage backend.

        If ``PARTS_SETTING`` is true, a non-empty table is written as a directory of ordered part files, each with a
        header. The parts are only renamed, which suits stores that support neither multipart upload nor concatenation.
        """
        spark = self._stored.sparkSession
        as_parts = spark.conf.get(PARTS_SETTING, "false").lower() == "true"
        files = {
            table_name: file
            for table_name, file in files.items()
            if not _is_fully_written(root / file.name)
        }
        for table_name in files.keys() - self._first_places.keys():
            empty_file = files.pop(table_name)
            (root / empty_file.name).publish_text(empty_file.header + "\n", staging_dir)
        if not files:
            return
        parts_by_file = self._write_pieces(
            files, staging_dir.new_child("text"), as_parts
        )
        if as_parts:
            for file, parts in zip(files.values(), parts_by_file):
                _commit_parts(parts, staging_dir.new_child("parts"), root / file.name)
        else:
            concatenate_files(
                spark,
                {
                    root / file.name: parts
                    for file, parts in zip(files.values(), parts_by_file)
                },
            )

    def _first_place(self) -> Column:
        return constant(self._first_places, "map<string,bigint>")[F.col("table_name")]

    def _write_pieces(
        self, files: Mapping[str, TextFile], temp_dir: Location, as_parts: bool
    ) -> list[list[Location]]:
        """Write each file's parts and return them in order.

        The header is prepended to each table's first line, or to each part's first line if ``as_parts`` is true.
        """
        file_info_by_table = {
            name: {"number": index, "header": files[name].header}
            for index, name in enumerate(files)
        }
        file_info = constant(
            file_info_by_table, "map<string,struct<number:int,header:string>>"
        )[F.col("table_name")]
        # A task reads whole splits of the materialized files, and each split contains consecutive lines.
        file_number = F.regexp_extract("_metadata.file_name", r"-c([0-9]+)[.]", 1).cast(
            "int"
        )
        split_key = (
            RANGE_ID,
            self._partition,
            file_number,
            F.col("_metadata.file_block_start"),
        )
        is_small = (
            not as_parts
            and sum(part["n_bytes"] for part in self._parts) <= ONE_PIECE_BYTES
        )
        part_key = F.concat_ws(
            "_", file_info["number"], *(() if is_small else split_key)
        ).alias("piece")
        lines_df = self._stored.where(F.col("table_name").isin(list(files)))
        lines_df = lines_df.select(part_key, RANGE_ID, "_place", "table_name", "line")
        if is_small:
            lines_df = lines_df.coalesce(1)
        if as_parts:
            first_positions_df = materialize(
                lines_df.groupBy("piece").agg(F.min("_place").alias("first_place"))
            )
            lines_df = stored_lookup_join(
                lines_df, first_positions_df, ["piece"], "inner"
            )
        header = F.when(
            F.col("_place")
            == (F.col("first_place") if as_parts else self._first_place()),
            file_info["header"],
        )
        text_df = lines_df.sortWithinPartitions("piece", RANGE_ID, "_place").select(
            "piece", F.concat_ws("\n", header, "line")
        )
        text_df.write.partitionBy("piece").option("maxRecordsPerFile", 0).text(
            temp_dir.uri, "none"
        )

        partition_names = [
            entry.name.removeprefix("piece=")
            for entry in temp_dir.entries()
            if not entry.is_file
        ]
        parts_by_file: list[list[Location]] = [[] for _ in files]
        for (index, *_), name in sorted(
            (list(map(int, name.split("_"))), name)
            for name in partition_names
            if name[0].isdigit()
        ):
            partition_dir = temp_dir / f"piece={name}"
            parts_by_file[index] += (
                partition_dir / entry.name
                for entry in partition_dir.entries()
                if entry.name.startswith("part-")
            )
        return parts_by_file


def _is_fully_written(table: Location) -> bool:
    """Return whether the table is complete. Files are written atomically, but an interrupted directory may lack parts."""
    return is_committed(table) if table.is_folder() else table.exists()


def _commit_parts(parts: Sequence[Location], draft: Location, table: Location) -> None:
    for index, part in enumerate(parts):
        part.move_to(draft / f"part-{index:010}.tsv")
    commit(draft, table)
