"""A single container for the roster and the phenotype tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.errors import MissingColumnsError, NonIntegerValueError
from cohortframe.functions.cells import is_not_whole, null_if_missing, whole_number
from cohortframe.functions.expressions import (
    to_string_array,
    constant,
    case_when,
    named,
)
from cohortframe.functions.tsv import join_cells
from cohortframe.model.dictionary import (
    ID_COLUMN,
    PHENOTYPE_TABLES,
    STUDY_TABLES,
    Field,
    Table,
)
from cohortframe.scaling.scratch import materialize
from cohortframe.scaling.sizes import spread

_FIELD_SCHEMA = "struct<number:int,name:string,low:double,high:double,is_integer:boolean,codes:array<string>>"


def get_table(name: str) -> Table:
    """Look up a table in the data dictionary by name, falling back to a table with no known columns."""
    return next(
        (table for table in STUDY_TABLES if table.name == name), Table(name, ())
    )


@dataclass(frozen=True)
class Study:
    """Study tables stacked in one DataFrame, so that updating all of them takes a single join.

    ``rows`` has ``table_name``, ``participant_id`` (null if missing) and ``cells``, the raw string values of the
    columns that ``tables`` defines for that table.
    """

    tables: tuple[Table, ...]
    rows: DataFrame

    @classmethod
    def from_wide(cls, wide: DataFrame, tables: Sequence[Table]) -> Study:
        """Build a study from a DataFrame with the columns of all ``tables``, emitting one row per input row and table."""
        names = [table.name for table in tables]
        table_name = F.explode(F.lit(names)) if len(names) > 1 else F.lit(names[0])
        return cls.from_stacked(wide.withColumn("table_name", table_name), tables)

    @classmethod
    def from_stacked(
        cls, stacked: DataFrame, tables: Sequence[Table] = PHENOTYPE_TABLES
    ) -> Study:
        """Build a study, selecting each row's columns by its ``table_name``. Rows from other tables are dropped."""
        table_name = F.col("table_name")
        cells = case_when(
            *(
                (table_name == table.name, to_string_array(table.columns))
                for table in tables
            )
        )
        known_rows = stacked.where(table_name.isin([table.name for table in tables]))
        return cls(
            tuple(tables),
            known_rows.select(
                table_name,
                null_if_missing(F.col(ID_COLUMN)).alias(ID_COLUMN),
                cells.alias("cells"),
            ),
        )

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> Study:
        """Build a study from one DataFrame per table name.

        Columns must be named as in the file headers. Unknown columns are treated as free text.
        """
        if tables_without_id := [
            name for name, df in frames.items() if ID_COLUMN not in df.columns
        ]:
            raise MissingColumnsError(
                f"the tables {tables_without_id} have no {ID_COLUMN}"
            )
        studies = (
            cls.from_wide(df, [get_table(name).with_header(df.columns)])
            for name, df in frames.items()
        )
        return reduce(cls.union, studies)

    @property
    def width(self) -> int:
        """The maximum number of cells in a row."""
        return max(len(table.fields) for table in self.tables)

    def union(self, other: Study) -> Study:
        """Return a study with the tables and rows of both studies."""
        return Study(self.tables + other.tables, self.rows.unionByName(other.rows))

    def only(self, *names: str) -> Study:
        """Filter the study to the named tables."""
        tables = tuple(table for table in self.tables if table.name in names)
        return Study(tables, self.rows.where(F.col("table_name").isin(list(names))))

    def covering(self, tables: Sequence[Table]) -> Study:
        """Select the given tables, appending any of their columns that this study lacks as nulls."""
        existing_headers = {table.name: table.header for table in self.tables}
        widened_tables = tuple(
            table.completing(existing_headers.get(table.name, ())) for table in tables
        )
        study = Study(widened_tables, self.only(*(table.name for table in tables)).rows)
        cells = F.transform(study.row_fields(), lambda _, index: F.get("cells", index))
        return study.with_rows(study.rows.withColumn("cells", cells))

    def stored(self) -> Study:
        """Materialize the rows to avoid recomputing a study that several steps read."""
        return self.with_rows(materialize(self.rows))

    def with_rows(self, rows: DataFrame) -> Study:
        """Return a copy with ``rows`` replaced. Extra columns are preserved."""
        return replace(self, rows=rows)

    def row_fields(self) -> Column:
        """Return the data dictionary entries for a row's cells. ``number`` is the field's index across all tables."""
        field_counter = count()

        def build_entry(field: Field) -> dict:
            low, high = field.bounds or (None, None)
            constraints = {
                "low": low,
                "high": high,
                "is_integer": field.is_integer,
                "codes": list(field.codes) or None,
            }
            return {"number": next(field_counter), "name": field.name} | constraints

        entries = {
            table.name: [build_entry(field) for field in table.fields]
            for table in self.tables
        }
        return constant(entries, f"map<string,array<{_FIELD_SCHEMA}>>")[
            F.col("table_name")
        ]

    def cells(self) -> DataFrame:
        """Explode to one row per ``cell``, with its data dictionary entry in ``field``."""
        rows = spread(self.rows, busy_share=0.5).withColumn("fields", self.row_fields())
        cells = rows.select("*", F.posexplode_outer("cells").alias("place", "cell"))
        return cells.withColumn("field", F.get("fields", "place")).drop(
            "cells", "fields", "place"
        )

    def tidied(self, share: bool = True) -> Study:
        """Normalize cells for storage: missing values become null and whole numbers in integer columns lose decimals.

        Input with too few partitions is first repartitioned across the cores, unless ``share`` is False.
        """

        def normalize_cell(cell: Column, field: Column) -> Column:
            return F.coalesce(
                F.when(field["is_integer"], whole_number(cell).cast("string")),
                null_if_missing(cell),
            )

        cells = F.zip_with("cells", self.row_fields(), normalize_cell)
        rows = spread(self.rows, busy_share=0.5) if share else self.rows
        return self.with_rows(rows.withColumn("cells", cells))

    def line(self) -> Column:
        """Serialize a row as a TSV record for its table's file."""
        return join_cells(F.concat(F.array(ID_COLUMN), "cells")).alias("line")

    def lines(self) -> DataFrame:
        """Return the rows with ``cells`` replaced by ``line``, the serialized TSV record."""
        return self.rows.select(
            "table_name",
            ID_COLUMN,
            self.line(),
            *self.rows.drop("table_name", ID_COLUMN, "cells").columns,
        )

    def is_typed(self) -> Column:
        """Check whether each of a row's integer columns is missing or holds a whole number."""
        invalid_flags = F.zip_with(
            "cells",
            self.row_fields(),
            lambda cell, field: field["is_integer"] & is_not_whole(cell),
        )
        return ~F.array_contains(invalid_flags, True)

    def not_whole_cells(self) -> DataFrame:
        """Return the cells in integer columns that are neither missing nor whole numbers."""
        cells = self.with_rows(self.rows.where(~self.is_typed())).cells()
        invalid_cells = cells.where(
            F.col("field.is_integer") & is_not_whole(F.col("cell"))
        )
        return invalid_cells.select(
            "table_name", ID_COLUMN, F.col("field.name").alias("column_name"), "cell"
        )

    def require_types(self) -> None:
        """Raise ``NonIntegerValueError`` if an integer column holds a value that would be rounded or dropped."""
        if invalid_row := self.not_whole_cells().first():
            table_name, participant_id, column_name, cell = invalid_row
            raise NonIntegerValueError(
                f"{table_name}.{column_name} of {participant_id} is {cell!r}, not a whole number"
            )

    def frame(self, name: str) -> DataFrame:
        """Return one table as a DataFrame with a string column per field, named as in the file header."""
        table_study = self.only(name)
        (table,) = table_study.tables
        columns = (
            F.get("cells", index).alias(field.header)
            for index, field in enumerate(table.fields)
        )
        return table_study.rows.select(ID_COLUMN, *columns)


def apply_types(df: DataFrame, table_name: str) -> DataFrame:
    """Cast a study table's integer columns to bigint, raising ``NonIntegerValueError`` rather than rounding."""
    study = Study.from_frames({table_name: df})
    study.require_types()
    integer_columns = [
        field.header for field in study.tables[0].fields if field.is_integer
    ]
    return df.withColumns(
        {name: whole_number(named(name).cast("string")) for name in integer_columns}
    )
