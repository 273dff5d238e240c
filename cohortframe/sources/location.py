"""A file or directory on shared storage, accessible from both the driver and Python tasks."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import SparkSession

from cohortframe.sources.storage import (
    LOCAL_ROOT,
    ArrowStorage,
    DirectoryEntry,
    HadoopStorage,
    direct_storage,
)
from cohortframe.sources.uploads import Upload

_URI_PATTERN = re.compile(
    r"(?P<root>[A-Za-z][A-Za-z0-9+.-]*:(?=/)(?://[^/]*)?)(?P<path>.*)", re.DOTALL
)


@dataclass(frozen=True)
class Location:
    """An absolute ``path`` on a ``storage`` backend."""

    storage: ArrowStorage | HadoopStorage
    path: str

    @classmethod
    def of(cls, spark: SparkSession, path: str | os.PathLike) -> Location:
        """Resolve a path as Spark would, using the cluster's default file system if it has no scheme."""
        path = os.fspath(path).rstrip("/")
        if not _URI_PATTERN.fullmatch(path):
            default_fs = spark.sql("SET fs.defaultFS").first()["value"]
            path = (
                LOCAL_ROOT + os.path.abspath(path)
                if default_fs.startswith(LOCAL_ROOT)
                else _qualify_path(default_fs, path)
            )
        root, path = _URI_PATTERN.fullmatch(path).groups()
        return cls(
            (
                direct_storage(root)
                if root.startswith(LOCAL_ROOT)
                else HadoopStorage(spark, root)
            ),
            path,
        )

    @classmethod
    def in_task(cls, uri: str) -> Location:
        """Resolve a URI or mounted path without a Spark session."""
        root, path = (
            _URI_PATTERN.fullmatch(uri)
            or _URI_PATTERN.fullmatch(LOCAL_ROOT + os.path.abspath(uri))
        ).groups()
        return cls(direct_storage(root), path)

    def direct(self) -> Location:
        """Return the equivalent location for tasks, resolving Hadoop mount tables because tasks cannot use them."""
        return (
            Location.in_task(self.storage.resolve(self.path))
            if isinstance(self.storage, HadoopStorage)
            else self
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI used by Spark."""
        return self.storage.root + self.path

    @property
    def pattern(self) -> str:
        """The URI with glob characters escaped, since Spark's readers treat paths as globs."""
        return self.storage.root + escape_glob(self.path)

    def __truediv__(self, name: str) -> Location:
        name = name.lstrip("/")
        return Location(self.storage, f"{self.path}/{name}") if name else self

    def with_suffix(self, suffix: str) -> Location:
        """Return the sibling location formed by appending ``suffix`` to this path."""
        return Location(self.storage, self.path + suffix)

    def new_child(self, prefix: str) -> Location:
        """Return a uniquely named location in this directory."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.storage.status(self.path) is not None

    def is_folder(self) -> bool:
        """Return whether this path is an existing directory."""
        entry = self.storage.status(self.path)
        return entry is not None and not entry.is_file

    def size(self) -> int:
        """Return the file size in bytes."""
        return self.storage.status(self.path).size_bytes

    def entries(self) -> Iterator[DirectoryEntry]:
        """List this directory non-recursively, including hidden entries.

        A symbolic link is listed as a file. If it points to a file, it has that file's size and modification time.
        """
        return self.storage.entries(self.path)

    def open(self) -> pa.NativeFile:
        """Open a file of any size for reading. Intended for tasks; the driver only reads small files and footers."""
        return self.storage.open(self.path)

    def read_bytes(self, offset: int = 0) -> bytes:
        """Read the file from byte ``offset`` to the end."""
        return self.storage.read(self.path, offset)

    def read_text(self) -> str:
        """Read the file as UTF-8 text."""
        return self.read_bytes().decode()

    def write(self, chunks: Iterable[bytes | pa.Buffer]) -> None:
        """Write the file, creating parent directories as needed."""
        self._make_parent()
        self.storage.write(self.path, chunks)

    def publish(
        self, chunks: Iterable[bytes | pa.Buffer], staging_dir: Location
    ) -> None:
        """Write the file atomically, either in a single upload or by writing to ``staging_dir`` and renaming."""
        if self.storage.is_object_store:
            self.write(chunks)
        else:
            (temp_file := staging_dir.new_child("file")).write(chunks)
            temp_file.move_to(self)

    def publish_text(self, text: str, staging_dir: Location) -> None:
        """Write a small text file atomically using ``publish``."""
        self.publish([text.encode()], staging_dir)

    def begin_upload(self, draft: Location) -> Upload:
        """Start a multipart upload to this ``direct`` location. Backends that need to stage the parts use ``draft``."""
        self._make_parent()
        return self.storage.begin_upload(self.path, draft.path)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory, creating the target's parent directories as needed."""
        target._make_parent()
        self.storage.move(self.path, target.path)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self.storage.make_folder(self.path)

    def _make_parent(self) -> None:
        if not self.storage.is_object_store:
            self.storage.make_folder(self.path.rpartition("/")[0] or "/")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _qualify_path(default_filesystem: str, path: str) -> str:
    if not path.startswith("/"):
        raise ValueError(
            f"give an absolute path or a URI on {default_filesystem}, not {path!r}"
        )
    return default_filesystem.rstrip("/") + path
