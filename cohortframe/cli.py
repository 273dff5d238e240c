"""Run any job from the command line. Job parameters are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from cohortframe.catalog import jobs
from cohortframe.errors import CurationError
from cohortframe.scaling.scratch import CHECKPOINT_SETTING, temporary_tables
from cohortframe.session import build_session

_OPTION_HELP = {
    "data_dir": "folder that holds the Parquet tables",
    "dataset_root": "dataset folder to read study tables, sidecars and file names from",
    "files": "folder of the labs' deliveries, or one lab's file",
    "output_dir": "folder for the job's files and reports",
}


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, is_required: bool
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation == "bool":
        subparser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif parameter.annotation.startswith("Mapping"):
        subparser.add_argument(
            flag, type=json.loads, default=parameter.default, metavar="JSON"
        )
    else:
        default = None if parameter.default is parameter.empty else parameter.default
        subparser.add_argument(
            flag,
            default=default,
            required=is_required,
            help=_OPTION_HELP.get(parameter.name),
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, source, *options = inspect.signature(job).parameters.values()
        _add_option(
            subparser,
            source,
            is_required=not {"dataset_root", "files"}
            & {option.name for option in options},
        )
        for option in options:
            _add_option(subparser, option, is_required=option.default is option.empty)
        subparser.add_argument(
            "--result",
            help="new Parquet folder for the returned table, which is otherwise shown",
        )
        subparser.add_argument(
            "--checkpoint-dir",
            help=f"shared scratch folder, unless {CHECKPOINT_SETTING} is set",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return the exit code: 0 on success, 1 if the input or output directory is rejected."""
    options = vars(_build_parser().parse_args(argv))
    job = jobs()[options.pop("job")]
    result_dir = options.pop("result")
    spark = build_session()
    if checkpoint_dir := options.pop("checkpoint_dir"):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cohortframe").setLevel(logging.INFO)
    with temporary_tables():
        try:
            result_df = job(spark, **options)
        except (CurationError, FileExistsError, FileNotFoundError) as error:
            print(f"{type(error).__name__}: {error}", file=sys.stderr)
            return 1
        if result_dir:
            result_df.write.parquet(result_dir)
        else:
            result_df.show()
    return 0
