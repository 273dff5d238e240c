"""Tests that sorting study tables does not recompute their input rows."""

from pyspark.sql import functions as F

from cohortframe.operators.study import Study
from cohortframe.sources.study_files import sort_tables


def test_sort_computes_each_row_once(spark):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    df = spark.range(0, 100, 1, 4).select(
        F.format_string("sub-%02d", 99 - F.col("id")).alias("participant_id")
    )
    study = Study.from_frames(
        {"notes": df.mapInArrow(count_rows, df.schema).withColumn("note", F.lit("x"))}
    )
    lines = sort_tables(study).numbered("line_no").select("line_no", "line").collect()
    assert dict(lines) == {number + 1: f"sub-{number:02}\tx" for number in range(100)}
    assert n_computed.value == 100
