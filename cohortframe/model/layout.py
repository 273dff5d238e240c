"""Valid file paths in the study's dataset: the EEG subset of the Brain Imaging Data Structure (BIDS)."""

LABEL_PATTERN = "[A-Za-z0-9]++"

# Regular expressions keyed by rule name. Paths start at the dataset root and must match in full.
LAYOUT_RULES = {
    "recording": (
        f"/sub-{LABEL_PATTERN}/(ses-{LABEL_PATTERN}/)?eeg/sub-{LABEL_PATTERN}(_ses-{LABEL_PATTERN})?_task-{LABEL_PATTERN}(_acq-{LABEL_PATTERN})?(_run-[0-9]+)?"
        "_(eeg[.](edf|bdf|vhdr|vmrk|eeg|set|fdt|json)|(channels|events)[.](tsv|json))"
    ),
    "electrodes": (
        f"/sub-{LABEL_PATTERN}/(ses-{LABEL_PATTERN}/)?eeg/sub-{LABEL_PATTERN}(_ses-{LABEL_PATTERN})?(_acq-{LABEL_PATTERN})?(_space-{LABEL_PATTERN})?"
        "_(electrodes[.](tsv|json)|coordsystem[.]json)"
    ),
    "subject": f"/sub-{LABEL_PATTERN}/((ses-{LABEL_PATTERN}/)?sub-{LABEL_PATTERN}(_ses-{LABEL_PATTERN})?_scans|sub-{LABEL_PATTERN}_sessions)[.](tsv|json)",
    "associated": "/(code|derivatives|sourcedata|stimuli)/.+",
    "phenotype": "/phenotype/[^/]+[.](tsv|json)",
    "inherited": f"/task-{LABEL_PATTERN}(_acq-{LABEL_PATTERN})?_(eeg[.]json|(channels|events)[.](tsv|json))",
    "top": "/(README([.](md|rst|txt))?|CHANGES|LICENSE|dataset_description[.]json|participants[.](tsv|json))",
}

# Extensions of recording files that contain signal samples, as opposed to headers, markers and metadata.
SIGNAL_EXTENSIONS = ("edf", "bdf", "eeg", "fdt")

# Paths containing this substring are macOS Finder metadata and are excluded from validation.
IGNORED_PATH_SUBSTRING = ".DS_Store"
