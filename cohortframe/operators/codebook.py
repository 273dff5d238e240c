"""Build the codebook: metadata and value frequencies for each documented column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.cells import is_missing
from cohortframe.functions.expressions import case_when
from cohortframe.model.dictionary import Field
from cohortframe.operators.settling import validate_cells
from cohortframe.operators.study import Study
from cohortframe.scaling.sizes import create_literal_df

VALID = "valid"
MISSING = "missing"
INVALID = "invalid"

_ENTRY_KEY_COLUMNS = ["table_name", "column_name", "entry"]


def _list_entries(field: Field) -> list[str]:
    """List a field's entries: each allowed code or integer (``VALID`` for decimals), plus missing and invalid."""
    allowed_values = (
        range(field.bounds[0], field.bounds[1] + 1)
        if field.is_integer
        else field.codes or [VALID]
    )
    return [*map(str, allowed_values), MISSING, INVALID]


def codebook(study: Study) -> DataFrame:
    """Return each ``entry`` of each coded or numeric column with ``n_rows`` (even 0), ``long_name`` and ``label``."""
    field = F.col("field")
    entry = case_when(
        (is_missing(F.col("cell")), MISSING),
        (~F.col("is_valid"), INVALID),
        (field["codes"].isNotNull(), F.col("cell")),
        (field["is_integer"], F.col("number").cast("bigint").cast("string")),
        otherwise=VALID,
    )
    documented_cells = validate_cells(study).where(
        field["codes"].isNotNull() | field["low"].isNotNull()
    )
    cells = (
        documented_cells.select("table_name", field["name"], entry)
        .toDF(*_ENTRY_KEY_COLUMNS)
        .withColumn("is_cell", F.lit(True))
    )
    entry_metadata = [
        dict(
            zip(_ENTRY_KEY_COLUMNS, (table.name, column.name, name)),
            long_name=column.long_name,
            label=column.levels.get(name),
        )
        for table in study.tables
        for column in table.fields
        if column.codes or column.bounds
        for name in _list_entries(column)
    ]
    schema = ", ".join(
        f"{name} string" for name in (*_ENTRY_KEY_COLUMNS, "long_name", "label")
    )
    return (
        cells.unionByName(
            create_literal_df(cells.sparkSession, entry_metadata, schema),
            allowMissingColumns=True,
        )
        .groupBy(*_ENTRY_KEY_COLUMNS)
        .agg(
            F.count("is_cell").alias("n_rows"),
            F.max("long_name").alias("long_name"),
            F.max("label").alias("label"),
        )
    )
