"""Replace participant ids with deterministic pseudonyms derived from a secret and the id."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.errors import CurationError
from cohortframe.functions import paths
from cohortframe.model.dictionary import ID_COLUMN
from cohortframe.model.layout import LABEL_PATTERN
from cohortframe.operators.study import Study
from cohortframe.scaling.joins import stored_lookup_join
from cohortframe.scaling.scratch import materialize

PSEUDONYM_DIGITS = 20


def assign_pseudonyms(ids: DataFrame, secret: str) -> DataFrame:
    """Return a materialized table that maps each of the ``ids``, which must be distinct, to its ``pseudonym``.

    Raises ``CurationError`` on a hash collision.
    """
    # Pass the secret as a scalar subquery rather than a literal to keep it out of query plans and their logs.
    secret_col = ids.sparkSession.createDataFrame(
        pa.table({"secret": [secret]})
    ).scalar()
    hash_prefix = F.substring(
        F.sha2(F.concat(secret_col, F.lit(":"), ID_COLUMN), 256), 1, PSEUDONYM_DIGITS
    )
    keys = materialize(
        ids.select(ID_COLUMN, F.concat(F.lit("sub-"), hash_prefix).alias("pseudonym"))
    )
    if n_collisions := keys.groupBy("pseudonym").count().where("count > 1").count():
        raise CurationError(
            f"{n_collisions} pseudonym(s) would stand for more than one id; choose another secret"
        )
    return keys


def pseudonymize_study(study: Study, keys: DataFrame) -> Study:
    """Replace each participant id with its pseudonym, dropping rows that have none."""
    rows = stored_lookup_join(study.rows, keys, [ID_COLUMN], "inner")
    return study.with_rows(
        rows.withColumn(ID_COLUMN, F.col("pseudonym")).select(study.rows.columns)
    )


def pseudonymize_paths(manifest: DataFrame, keys: DataFrame) -> DataFrame:
    """Map each valid file ``path`` to its pseudonymized ``new_path``, for subjects that have a ``pseudonym``."""
    path = F.col("path")
    files = manifest.where(F.col("is_file") & paths.is_valid_path(path)).select(
        path, paths.extract_subject(path).alias(ID_COLUMN)
    )
    new_path = F.regexp_replace(
        path, F.lit(f"/sub-{LABEL_PATTERN}"), F.concat(F.lit("/"), "pseudonym")
    )
    return stored_lookup_join(files, keys, [ID_COLUMN], "inner").select(
        "pseudonym", path, new_path.alias("new_path")
    )
