"""Tests for dataset file listing, path validation and approximate file statistics."""

from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortframe.catalog import sql
from cohortframe.operators import inheritance, standard_layout
from cohortframe.sources.tree import list_files
from tests.comparison import collect_sorted_rows
from tests.tables import NOON, manifest_row, report, write_files

LEGAL_PATHS = [
    "/README",
    "/participants.tsv",
    "/phenotype/ces.tsv",
    "/code/deep/er/and/deeper/convert [old] 100%.py",
    "/task-rest_eeg.json",
    "/sub-AAA01/sub-AAA01_scans.tsv",
    "/sub-AAA01/eeg/sub-AAA01_electrodes.tsv",
    "/sub-AAA01/eeg/sub-AAA01_task-rest_eeg.json",
    "/sub-AAA01/eeg/sub-AAA01_task-rest_eeg.vhdr",
    "/sub-AAA01/ses-1/eeg/sub-AAA01_ses-1_task-rest_run-01_events.tsv",
]
ILLEGAL_PATHS = [
    "/.hidden",
    "/_junk.txt",
    "/phenotype/ces.csv",
    "/sub-AAA01/eeg/sub-AAA01_eeg.json",
    "/sub-AAA01/eeg/sub-AAA02_task-rest_eeg.json",
    "/sub-AAA01/ses-1/eeg/sub-AAA01_task-rest_eeg.edf",
    "/übung.txt",
]
FILES = [*LEGAL_PATHS, *ILLEGAL_PATHS, "/sub-AAA01/.DS_Store"]

STANDARD_VERDICTS = {
    "/CITATION.cff": "legal",
    "/T1w.json": "legal",
    "/acq-fast_dwi.bval": "legal",
    "/sub-1/sub-1_task-go_bold.json": "legal",
    "/sub-1/anat/sub-1_acq-x_run-2_part-mag_T1w.nii.gz": "legal",
    "/sub-1/anat/sub-1_flip-1_mt-on_MPM.nii": "legal",
    "/sub-1/ses-a/func/sub-1_ses-a_task-go_dir-AP_echo-1_bold.nii.gz": "legal",
    "/sub-1/fmap/sub-1_dir-PA_epi.json": "legal",
    "/sub-1/perf/sub-1_aslcontext.tsv": "legal",
    "/sub-1/meg/sub-1_task-go_meg.ds/inner/any name.res4": "legal",
    "/sub-1/meg/sub-1_task-go_meg/config": "legal",
    "/sub-1/meg/sub-1_acq-calibration_meg.dat": "legal",
    "/sub-1/ieeg/sub-1_task-go_ieeg.nwb": "legal",
    "/sub-1/eeg/sub-1_task-go_recording-pulse_physio.tsv.gz": "legal",
    "/sub-1/pet/sub-1_trc-FDG_recording-manual_blood.tsv": "legal",
    "/sub-1/micr/sub-1_sample-A_stain-B_chunk-1_SPIM.ome.tif": "legal",
    "/sub-1/nirs/sub-1_task-go_nirs.snirf": "legal",
    "/sub-1/motion/sub-1_task-go_tracksys-imu_motion.tsv": "legal",
    "/sub-1/beh/sub-1_task-go_beh.tsv": "legal",
    "/misc/notes.txt": "unknown_folder",
    "/sub-1/EEG/sub-1_task-go_eeg.edf": "unknown_folder",
    "/sub-1/eeg/old/sub-1_task-go_eeg.edf": "unknown_folder",
    "/sub-1/eeg/sub-1_task-go_eeg.edf/inside": "unknown_folder",
    "parts/sub-1//eeg/sub-1_task-go_/eeg/.edf/": "unknown_folder",
    "/sub-1/eeg/sub-1_task-go_eeg (2).edf": "malformed_name",
    "/sub-1/eeg/sub-1_task-go_day-2_eeg.edf": "unknown_entity",
    "/sub-1/eeg/sub-1_task-go_run-two_eeg.edf": "bad_label",
    "/sub-1/eeg/sub-1_task-übung_eeg.edf": "bad_label",
    "/sub-1/eeg/sub-1_run-1_task-go_eeg.edf": "entities_out_of_order",
    "/sub-1/eeg/sub-1_task-a_task-b_eeg.edf": "entities_out_of_order",
    "/sub-1/eeg/sub-10_task-go_eeg.edf": "label_mismatch",
    "/sub-1/ses-a/eeg/sub-1_task-go_eeg.edf": "label_mismatch",
    "/sub-1_task-go_eeg.json": "label_mismatch",
    "/sub-1/eeg/sub-1_task-go_bold.nii": "unknown_suffix",
    "/sub-1/eeg/sub-1_task-go_eeg.EDF": "wrong_extension",
    "/sub-1/sub-1_task-go_eeg.edf": "wrong_extension",
    "/sub-1/meg/sub-1_task-go_meg.ds": "wrong_extension",
    "/sub-1/eeg/sub-1_task-go_echo-1_eeg.edf": "entity_not_allowed",
    "/sub-1/eeg/sub-1_eeg.edf": "missing_entity",
    "/sub-1/meg/sub-1_acq-any_meg.fif": "missing_entity",
    "/sub-1/ses-1/sub-1_ses-1_sessions.tsv": "unknown_suffix",
    "/sub-1/anat/sub-1_flip-1_MPM.nii": "missing_entity",
}


@pytest.fixture
def dataset(tmp_path):
    return write_files(
        tmp_path / "data set", dict.fromkeys(FILES, "") | {"/sub-BBB2": None}
    )


def make_signal_row(subject, run=1, **overrides):
    return manifest_row(
        f"/sub-{subject}/eeg/sub-{subject}_task-go_run-{run}_eeg.edf", **overrides
    )


def test_data_file_is_joined_only_to_applicable_filename_patterns(spark, monkeypatch):
    data_path = "/sub-1/func/sub-1_task-x_run-1_bold.nii"
    sidecars = ["/run-1_bold.json", "/sub-1/sub-1_task-x_bold.json"]
    unrelated_sidecars = [
        f"/task-x_{key}-1_bold.json" for key in ("acq", "ce", "rec", "dir", "echo")
    ]
    paths = [
        data_path,
        *sidecars,
        *unrelated_sidecars,
        "/sub-1/ses-1/func/sub-1_ses-1_task-x_bold.json",
    ]
    manifest_df = spark.createDataFrame(
        [(path, True) for path in paths], "path string, is_file boolean"
    )
    real_join = inheritance.stored_lookup_join
    lookup_dfs = []
    monkeypatch.setattr(
        inheritance,
        "stored_lookup_join",
        lambda *args: lookup_dfs.append(args[1]) or real_join(*args),
    )
    result_df = inheritance.resolve_inherited_metadata(
        standard_layout.check_paths(manifest_df)
    )
    assert collect_sorted_rows(result_df) == [
        (data_path, sidecars[0], ".json", 2, False),
        (data_path, sidecars[1], ".json", 1, False),
    ]
    assert [len(row[-1]) for row in lookup_dfs[0].collect()] == [2]


@pytest.fixture
def busy_labs(data_dir):
    rng = np.random.default_rng(0)
    labs = [None] * 20_000 + ["AAA"] * 3_000 + ["BBB"] * 150 + ["CCC"] * 3 + ["DDD"]
    rows = [
        make_signal_row(
            rng.integers(15_000),
            run,
            lab=lab,
            size_bytes=int(rng.lognormal(15, 2)),
            modified_at=NOON if run % 7 else None,
            uploaded_at=NOON + timedelta(seconds=rng.normal(0, 3e6)),
        )
        for run, lab in enumerate(labs)
    ]
    return data_dir(file_manifest=rows)
