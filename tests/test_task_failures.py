"""Tests that jobs produce the same rows and files when Spark tasks fail partway and are retried."""

import pytest
from pyspark import TaskContext

from cohortframe.catalog import jobs, sql
from cohortframe.sources.inputs import Inputs
from tests.awkward_study import generate_edge_case_tables
from tests.comparison import assert_same_rows, run_sql


def inject_first_attempt_failure(df):
    """Return the same rows, but make each task that reads them fail its first attempt after yielding its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this executor is lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def read_dataset_files(root):
    files = (
        path
        for path in root.rglob("*")
        if path.is_file() and "derivatives" not in path.parts
    )
    return {path.relative_to(root): path.read_bytes() for path in files}


@pytest.mark.parametrize("name", ["sort_tables"])
def test_task_retries_produce_identical_output(
    spark, data_dir, tmp_path, monkeypatch, name
):
    input_dir = data_dir(**generate_edge_case_tables(seed=5))
    original_table = Inputs.table
    jobs()[name](spark, input_dir, tmp_path / "undisturbed")
    monkeypatch.setattr(
        Inputs,
        "table",
        lambda *args: inject_first_attempt_failure(original_table(*args)),
    )
    assert_same_rows(
        jobs()[name](spark, input_dir, tmp_path / "retried").toArrow(),
        run_sql(sql(name), input_dir),
    )
    assert (
        read_dataset_files(tmp_path / "retried")
        == read_dataset_files(tmp_path / "undisturbed")
        != {}
    )
