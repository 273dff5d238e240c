"""Loading and version tracking for job inputs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, reduce
from operator import or_
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.functions.paths import extract_lab_code, extract_subject
from cohortframe.model.dictionary import ROSTER, STUDY_TABLES, Table
from cohortframe.model.standard import NAMING_RULES, NamingRule
from cohortframe.model.template import EEG_TEMPLATE, Template
from cohortframe.operators.study import Study
from cohortframe.scaling.sizes import create_literal_df
from cohortframe.sources.location import Location
from cohortframe.sources.run import Run, open_run
from cohortframe.sources.sidecar_files import is_sidecar_file, read_sidecars
from cohortframe.sources.study_files import (
    StudyFiles,
    read_study_files,
    list_study_files,
    list_table_parts,
)
from cohortframe.sources.tables import SCHEMAS, read_table, to_naming_rules, to_template
from cohortframe.sources.tree import list_files
from cohortframe.sources.tsv_blocks import read_blocks

# Names of the inputs read from a dataset folder. Parquet inputs are identified by their file name.
_STUDY_TABLES = "study-tables"
_ALL_FILES = "file-listing"
_SIDECAR_FILES = "sidecar-files"
_TSV_FILES = "tab-separated-files"


class Inputs:
    """Provides a job's inputs from the Parquet tables in ``data_dir``.

    If ``dataset_root`` is set, the study tables, sidecars, manifest and TSV files are read from that dataset folder
    instead. A job that needs no other inputs can run without ``data_dir``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None, dataset_root: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.dataset_root = dataset_root
        self._tables: dict[str, DataFrame] = {}
        self._read: set[str] = set()
        self._run: Run | None = None
        self._lock = RLock()

    @contextmanager
    def run(
        self, job: str, output_dir: str | None, **settings: object
    ) -> Iterator[Run]:
        """Open a run of ``job`` that pins the version of each input on first read.

        The run cannot be resumed once a pinned input has changed, even if the stage that read it has completed.
        Inputs that the job does not read may change freely.
        """
        input_paths = {"data_dir": self.data_dir, "dataset_root": self.dataset_root}
        try:
            with open_run(
                self.spark, job, output_dir, **input_paths, **settings
            ) as self._run:
                self._read.update(self._run.pinned_inputs())
                for name in sorted(self._read):
                    self._run.pin_input(name, self._version(name))
                yield self._run
        finally:
            self._run = None

    def _note(self, name: str) -> None:
        with self._lock:
            if self._run and name not in self._read:
                self._run.pin_input(name, self._version(name))
            self._read.add(name)

    def _version(self, name: str) -> str:
        if name.endswith(".parquet"):
            return _compute_table_version(
                self.spark, Location.of(self.spark, self.data_dir) / name
            )
        root = Location.of(self.spark, self.dataset_root)
        if name == _STUDY_TABLES:
            parts = [
                list_table_parts(root, file_name)
                for file_name in list_study_files(root).values()
            ]
            return hashlib.sha256(repr(parts).encode()).hexdigest()
        # Exclude derived data, since it may contain job outputs and run state.
        full_path = F.concat(F.lit(root.path), "path", F.lit("/"))
        output_path = self._run.root.path
        derived_prefixes = (
            f"{root.path}/derivatives/",
            f"{output_path}/",
            f"{output_path}.",
        )
        is_derived = reduce(or_, map(full_path.startswith, derived_prefixes))
        is_input = {
            _ALL_FILES: F.lit(True),
            _SIDECAR_FILES: is_sidecar_file(),
            _TSV_FILES: _is_tsv_file(),
        }[name]
        return compute_listing_version(self._listing.where(is_input & ~is_derived))

    def table(self, name: str) -> DataFrame:
        """Read the named Parquet table from ``data_dir``."""
        if self.data_dir is None:
            raise FileNotFoundError(
                f"the job needs a data folder with the table {name}"
            )
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        self._note(f"{name}.parquet")
        return self._tables[name]

    def optional_table(self, name: str) -> DataFrame | None:
        """Read the named Parquet table, or return None if it does not exist. Its absence is pinned as well."""
        if self.data_dir is None:
            return None
        self._note(f"{name}.parquet")
        return (
            self.table(name)
            if (Location.of(self.spark, self.data_dir) / f"{name}.parquet").exists()
            else None
        )

    @cached_property
    def naming_rules(self) -> Sequence[NamingRule]:
        """The study's naming rules for all modalities, falling back to the built-in rules."""
        rules_df = self.optional_table("layout_rules")
        return (
            NAMING_RULES
            if rules_df is None
            else to_naming_rules(rules_df) or NAMING_RULES
        )

    @cached_property
    def template(self) -> Template:
        """The study's sidecar template, or the standard template if ``data_dir`` is not set."""
        return (
            to_template(self.table("sidecar_template"))
            if self.data_dir
            else EEG_TEMPLATE
        )

    @cached_property
    def overrides(self) -> DataFrame:
        """The curators' sidecar overrides. Empty if ``data_dir`` is not set."""
        name = "sidecar_overrides"
        return (
            self.table(name)
            if self.data_dir
            else create_literal_df(self.spark, [], SCHEMAS[name])
        )

    def study(self, tables: Sequence[Table] | None = None) -> Study:
        """Load the given study tables, or all of them by default."""
        if self.dataset_root:
            return (
                self.study_files.study.covering(tables)
                if tables
                else self.study_files.study
            )
        tables = tables or STUDY_TABLES
        parts = (
            [Study.from_wide(self.table("participants"), [ROSTER])]
            if ROSTER in tables
            else []
        )
        if phenotype_tables := [table for table in tables if not table.is_roster]:
            parts.append(Study.from_stacked(self.table("phenotypes"), phenotype_tables))
        return reduce(Study.union, parts)

    @cached_property
    def study_files(self) -> StudyFiles:
        """The study tables in the dataset folder, with the source locations of their rows."""
        files = read_study_files(self.spark, Location.of(self.spark, self.dataset_root))
        self._note(_STUDY_TABLES)
        return files

    @cached_property
    def _listing(self) -> DataFrame:
        return list_files(self.spark, self.dataset_root)

    @cached_property
    def manifest(self) -> DataFrame:
        """All files and folders. For a dataset folder, ``checksum`` is null and ``lab`` is derived from the subject."""
        if not self.dataset_root:
            return self.table("file_manifest")
        self._note(_ALL_FILES)
        return self._listing.select(
            "path",
            "is_file",
            extract_lab_code(extract_subject(F.col("path"))).alias("lab"),
            "size_bytes",
            F.lit(None).cast("string").alias("checksum"),
            "modified_at",
            F.col("modified_at").alias("uploaded_at"),
        )

    @cached_property
    def sidecars(self) -> DataFrame:
        """The raw sidecars, as delivered."""
        if not self.dataset_root:
            return self.table("sidecars")
        self._note(_SIDECAR_FILES)
        return read_sidecars(self.spark, self.dataset_root, listing=self._listing)

    def tsv_files(self, predicate: Column | None = None) -> DataFrame:
        """Read the raw TSV files, optionally filtered by a ``predicate`` on ``file_name``.

        For a dataset folder, ``file_id`` is the hash of the path, and a large file is split into several rows, each
        with its ``start`` offset.
        """
        predicate = F.lit(True) if predicate is None else predicate
        if not self.dataset_root:
            return self.table("tsv_files").where(predicate)
        self._note(_TSV_FILES)
        files_df = self._listing.where(_is_tsv_file()).select(
            F.xxhash64("path").alias("file_id"),
            extract_lab_code(extract_subject(F.col("path"))).alias("lab"),
            F.substr("path", F.lit(2)).alias("file_name"),
            F.col("modified_at").alias("received_at"),
            "path",
            "size_bytes",
        )
        return read_blocks(
            files_df.where(predicate), Location.of(self.spark, self.dataset_root)
        ).drop("path", "size_bytes")


def _is_tsv_file() -> Column:
    return F.col("is_file") & F.col("path").endswith(".tsv")


def compute_listing_version(listing_df: DataFrame) -> str:
    """Compute a digest of a listing's paths, sizes and modification times on the executors, ignoring folder timestamps."""
    entry_hash = F.xxhash64(
        "path", "size_bytes", F.when(F.col("is_file"), F.col("modified_at"))
    )
    return "{} entries, {}".format(
        *listing_df.agg(F.count("*"), F.bit_xor(entry_hash)).first()
    )


def _compute_table_version(spark: SparkSession, location: Location) -> str:
    if not location.is_folder():
        return repr(location.storage.status(location.path))
    files_df = spark.read.load(location.pattern, "binaryFile", recursiveFileLookup=True)
    listing_df = files_df.selectExpr(
        "path",
        "true AS is_file",
        "length AS size_bytes",
        "modificationTime AS modified_at",
    )
    return compute_listing_version(listing_df)
