"""A commit protocol that distinguishes complete Parquet tables from partial writes left by an interrupted run.

A rename is not enough, because object stores rename a folder by copying it file by file. Each attempt is therefore
written to its own staging folder with a commit marker that lists its files. A table is committed only if all exist.
"""

from __future__ import annotations

import json

from cohortframe.sources.location import Location

# Parquet readers skip names that start with an underscore.
_COMMIT_MARKER = "_files.json"


def is_committed(table_dir: Location) -> bool:
    """Return whether ``table_dir`` has a commit marker that matches its files."""
    marker = table_dir / _COMMIT_MARKER
    return marker.exists() and json.loads(marker.read_text()) == _get_file_sizes(
        table_dir
    )


def commit(staging_dir: Location, table_dir: Location) -> None:
    """Write the commit marker and move a staged table into place. Existing output is moved to ``<staging_dir>-superseded``."""
    (staging_dir / _COMMIT_MARKER).write(
        [json.dumps(_get_file_sizes(staging_dir)).encode()]
    )
    if table_dir.exists():
        table_dir.move_to(staging_dir.with_suffix("-superseded"))
    staging_dir.move_to(table_dir)


def _get_file_sizes(folder: Location) -> dict[str, object]:
    entries = (
        entry for entry in folder.entries() if not entry.name.startswith((".", "_"))
    )
    return {
        entry.name: (
            entry.size_bytes if entry.is_file else _get_file_sizes(folder / entry.name)
        )
        for entry in entries
    }
