"""Tests for building a release and running jobs from the CLI."""

import json

import pyarrow.parquet as pq
import pytest

from cohortframe.catalog import jobs as all_jobs
from cohortframe.cli import main
from cohortframe.sources.run import open_run

FRONT_MATTER = {
    "description": {"Name": "Test"},
    "readme": "Read me.",
    "licence": "CC0",
    "columns": {"lab": "Site"},
}


def read_published_files(release_dir):
    files = (
        path
        for path in release_dir.rglob("*")
        if path.is_file() and "derivatives" not in path.parts
    )
    return {str(path.relative_to(release_dir)): path.read_bytes() for path in files}


def stop(*_):
    raise InterruptedError


@pytest.mark.parametrize("lost", ["part-00001*", "_files.json", "nothing"])
def test_resumed_run_recomputes_table_only_if_partially_committed(
    spark, output_dir, lost
):
    with pytest.raises(InterruptedError), open_run(
        spark, "counting", output_dir
    ) as run:
        run.table(
            "numbers",
            spark.range(0, 6, numPartitions=3).selectExpr("id", "'first' AS attempt"),
        )
        stop()
    for file in (output_dir / "numbers.parquet").glob(lost):
        file.unlink()
    with open_run(spark, "counting", output_dir) as run:
        stored_df = run.table(
            "numbers", spark.range(6).selectExpr("id", "'second' AS attempt")
        )
    assert sorted(stored_df.collect()) == [
        (number, "first" if lost == "nothing" else "second") for number in range(6)
    ]


def test_cli_reports_missing_table_by_name(spark, tmp_path, capsys):
    assert main(["check_ranges", "--data-dir", str(tmp_path)]) == 1
    assert "there is no table responses" in capsys.readouterr().err


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in all_jobs())
