"""File naming rules for raw data in the Brain Imaging Data Structure (BIDS) 1.9.0, covering all modalities.

These are the defaults. A study can override them with its own ``layout_rules`` table.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

VERSION = "1.9.0"

# The entities after subject and session, in the order they must appear in a file name.
_ENTITY_ORDER = (
    "sample task tracksys acq ce trc stain rec dir run mod echo flip inv mt part proc space split recording chunk"
).split()

# Value patterns for entities that do not accept arbitrary alphanumeric labels.
RESTRICTED_LABELS = dict.fromkeys(
    ("run", "echo", "flip", "inv", "split", "chunk"), "[0-9]+"
) | {
    "mt": "on|off",
    "part": "mag|phase|real|imag",
}

# Paths exempt from the naming rules: dataset-level files and directories with unrestricted contents.
EXEMPT_PATHS_PATTERN = (
    "/(README([.](md|rst|txt))?|CHANGES|LICENSE|CITATION[.]cff)"
    "|/(dataset_description|genetic_info|scans|sessions)[.]json"
    "|/(participants|samples|phenotype/[^/]+)[.](tsv|json)"
    "|/(code|derivatives|sourcedata|stimuli)/.+"
)

# Metadata files with these extensions may be stored in a parent directory of their data and may omit entities.
_INHERITABLE_EXTENSIONS = (".json", ".tsv", ".bval", ".bvec")


class NamingRule(NamedTuple):
    """The files allowed in a ``datatype`` directory, or in a parent directory if their extension is in ``inherited``.

    An extension with a trailing slash denotes a recording stored as a directory. ``entities`` lists the allowed keys
    in order, and each element of ``required`` is either a key or a full key-value entity.
    """

    datatype: str
    suffixes: Sequence[str]
    extensions: Sequence[str]
    inherited: Sequence[str]
    entities: Sequence[str]
    required: Sequence[str]


def _build_rules(
    datatypes: str,
    suffixes: str,
    extensions: str,
    required: str = "",
    optional: str = "",
) -> list[NamingRule]:
    """Build one rule per datatype from space-separated lists."""
    entity_keys = {
        entity.partition("-")[0] for entity in f"{required} {optional}".split()
    }
    inherited = [
        extension
        for extension in extensions.split()
        if extension in _INHERITABLE_EXTENSIONS
    ]
    rule_args = (
        suffixes.split(),
        extensions.split(),
        inherited,
        sorted(entity_keys, key=_ENTITY_ORDER.index),
        required.split(),
    )
    return [NamingRule(datatype, *rule_args) for datatype in datatypes.split()]


_IMAGE_EXTENSIONS = ".nii .nii.gz .json"
_TABLE_EXTENSIONS = ".tsv .json"
_TIMESERIES_EXTENSIONS = ".tsv.gz .json"
_MEG_EXTENSIONS = ".fif .ds/ / .sqd .con .raw .ave .mrk .kdf .mhd .trg .chn .json"
_ANAT_ENTITIES = "task acq ce rec run chunk"
_FUNC_ENTITIES = "acq ce rec dir run"

NAMING_RULES = (
    *_build_rules(
        "anat",
        "T1w T2w PDw T2starw FLAIR inplaneT1 inplaneT2 PDT2 angio T2star FLASH PD",
        _IMAGE_EXTENSIONS,
        optional=f"{_ANAT_ENTITIES} echo part",
    ),
    *_build_rules(
        "anat",
        "T1map T2map T2starmap R1map R2map R2starmap PDmap MTRmap MTsat UNIT1 T1rho MWFmap MTVmap Chimap S0map M0map",
        _IMAGE_EXTENSIONS,
        optional=_ANAT_ENTITIES,
    ),
    *_build_rules(
        "anat", "defacemask", _IMAGE_EXTENSIONS, optional=f"{_ANAT_ENTITIES} mod"
    ),
    *_build_rules(
        "anat", "MESE MEGRE", _IMAGE_EXTENSIONS, "echo", f"{_ANAT_ENTITIES} part"
    ),
    *_build_rules(
        "anat", "VFA", _IMAGE_EXTENSIONS, "flip", f"{_ANAT_ENTITIES} echo part"
    ),
    *_build_rules("anat", "IRT1", _IMAGE_EXTENSIONS, "inv", f"{_ANAT_ENTITIES} part"),
    *_build_rules(
        "anat", "MP2RAGE", _IMAGE_EXTENSIONS, "inv", f"{_ANAT_ENTITIES} echo flip part"
    ),
    *_build_rules(
        "anat", "MPM MTS", _IMAGE_EXTENSIONS, "flip mt", f"{_ANAT_ENTITIES} echo part"
    ),
    *_build_rules("anat", "MTR", _IMAGE_EXTENSIONS, "mt", f"{_ANAT_ENTITIES} part"),
    *_build_rules(
        "func",
        "bold cbv sbref",
        _IMAGE_EXTENSIONS,
        "task",
        f"{_FUNC_ENTITIES} echo part chunk",
    ),
    *_build_rules(
        "func", "phase", _IMAGE_EXTENSIONS, "task", f"{_FUNC_ENTITIES} echo chunk"
    ),
    *_build_rules("func", "events", _TABLE_EXTENSIONS, "task", _FUNC_ENTITIES),
    *_build_rules(
        "func",
        "physio stim",
        _TIMESERIES_EXTENSIONS,
        "task",
        f"{_FUNC_ENTITIES} recording",
    ),
    *_build_rules(
        "dwi",
        "dwi",
        f"{_IMAGE_EXTENSIONS} .bval .bvec",
        optional="acq rec dir run part chunk",
    ),
    *_build_rules(
        "dwi", "sbref", _IMAGE_EXTENSIONS, optional="acq rec dir run part chunk"
    ),
    *_build_rules(
        "dwi perf",
        "physio stim",
        _TIMESERIES_EXTENSIONS,
        optional="acq rec dir run recording",
    ),
    *_build_rules(
        "fmap",
        "phasediff phase1 phase2 magnitude1 magnitude2 magnitude fieldmap",
        _IMAGE_EXTENSIONS,
        "",
        "acq run chunk",
    ),
    *_build_rules(
        "fmap", "epi m0scan", _IMAGE_EXTENSIONS, "dir", "acq ce run part chunk"
    ),
    *_build_rules(
        "fmap", "TB1DAM", _IMAGE_EXTENSIONS, "flip", "acq ce rec run inv part chunk"
    ),
    *_build_rules(
        "fmap",
        "TB1EPI",
        _IMAGE_EXTENSIONS,
        "echo flip",
        "acq ce rec run inv part chunk",
    ),
    *_build_rules(
        "fmap",
        "TB1SRGE",
        _IMAGE_EXTENSIONS,
        "flip inv",
        "acq ce rec run echo part chunk",
    ),
    *_build_rules(
        "fmap",
        "TB1AFI TB1TFL TB1RFM RB1COR",
        _IMAGE_EXTENSIONS,
        optional="acq ce rec run echo flip inv part chunk",
    ),
    *_build_rules(
        "fmap", "TB1map RB1map", _IMAGE_EXTENSIONS, optional="acq ce rec run chunk"
    ),
    *_build_rules("perf", "asl m0scan", _IMAGE_EXTENSIONS, optional="acq rec dir run"),
    *_build_rules("perf", "aslcontext", _TABLE_EXTENSIONS, optional="acq rec dir run"),
    *_build_rules("perf", "asllabeling", ".jpg .png .tif", optional="acq rec run"),
    *_build_rules("meg", "meg", _MEG_EXTENSIONS, "task", "acq run proc split"),
    *_build_rules("meg", "meg", ".dat", "acq-calibration"),
    *_build_rules("meg", "meg", ".fif", "acq-crosstalk"),
    *_build_rules("meg", "headshape", ".pos .hsp .elp .txt", optional="acq"),
    *_build_rules("meg", "markers", ".sqd .mrk", optional="task acq space"),
    *_build_rules("meg", "channels", _TABLE_EXTENSIONS, "task", "acq run proc"),
    *_build_rules(
        "meg", "physio stim", _TIMESERIES_EXTENSIONS, "task", "acq run proc recording"
    ),
    *_build_rules(
        "eeg", "eeg", ".edf .bdf .vhdr .vmrk .eeg .set .fdt .json", "task", "acq run"
    ),
    *_build_rules(
        "ieeg",
        "ieeg",
        ".edf .vhdr .vmrk .eeg .set .fdt .nwb .mefd/ .json",
        "task",
        "acq run",
    ),
    *_build_rules("nirs", "nirs", ".snirf .json", "task", "acq run"),
    *_build_rules("nirs", "optodes", _TABLE_EXTENSIONS, optional="acq"),
    *_build_rules("beh", "beh", _TABLE_EXTENSIONS, "task", "acq run"),
    *_build_rules("eeg ieeg nirs", "channels", _TABLE_EXTENSIONS, "task", "acq run"),
    *_build_rules(
        "eeg ieeg meg", "electrodes", _TABLE_EXTENSIONS, optional="acq space"
    ),
    *_build_rules("eeg ieeg", "coordsystem", ".json", optional="acq space"),
    *_build_rules("meg nirs", "coordsystem", ".json", optional="acq"),
    *_build_rules("eeg ieeg meg nirs", "photo", ".jpg .png .tif", optional="acq"),
    *_build_rules(
        "beh eeg ieeg meg nirs", "events", _TABLE_EXTENSIONS, "task", "acq run"
    ),
    *_build_rules(
        "beh eeg ieeg nirs",
        "physio stim",
        _TIMESERIES_EXTENSIONS,
        "task",
        "acq run recording",
    ),
    *_build_rules("pet", "pet", _IMAGE_EXTENSIONS, optional="task trc rec run"),
    *_build_rules("pet", "blood", _TABLE_EXTENSIONS, "recording", "task trc rec run"),
    *_build_rules("pet", "events", _TABLE_EXTENSIONS, "task", "trc rec run"),
    *_build_rules(
        "pet",
        "physio stim",
        _TIMESERIES_EXTENSIONS,
        optional="task trc rec run recording",
    ),
    *_build_rules(
        "micr",
        "TEM SEM uCT BF DF PC DIC FLUO CONF PLI CARS 2PE MPE SR NLO OCT SPIM",
        ".ome.tif .ome.btf .ome.zarr/ .png .tif .json",
        "sample",
        "acq stain run chunk",
    ),
    *_build_rules("micr", "photo", ".jpg .png .tif .json", "sample", "acq"),
    *_build_rules(
        "motion", "motion channels", _TABLE_EXTENSIONS, "task tracksys", "acq run"
    ),
    *_build_rules("motion", "events", _TABLE_EXTENSIONS, "task", "tracksys acq run"),
    *_build_rules(
        "motion",
        "physio stim",
        _TIMESERIES_EXTENSIONS,
        "task",
        "tracksys acq run recording",
    ),
)
