"""Storage backends that access a file system either directly, as tasks must, or through the driver's JVM.

All backends take absolute paths under a root such as ``s3a://bucket``. ``Location`` selects the backend and
documents the semantics of each operation.
"""

from __future__ import annotations

import os
import stat
import string
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from importlib import import_module
from importlib.util import find_spec
from itertools import islice
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.fs as pafs
from py4j.java_gateway import JavaObject
from pyspark.errors import UnsupportedOperationException
from pyspark.sql import SparkSession

from cohortframe.sources.uploads import (
    MountedUpload,
    MultipartUpload,
    StreamedUpload,
    Upload,
)

LOCAL_ROOT = "file:"

_S3_SCHEMES = ("s3", "s3a", "s3n")
_ARROW_SCHEMES = dict.fromkeys(_S3_SCHEMES, "s3")
_OBJECT_STORES = (*_S3_SCHEMES, "gs")


class DirectoryEntry(NamedTuple):
    """An entry in a directory listing. ``size_bytes`` is None for directories."""

    name: str
    is_file: bool
    size_bytes: int | None
    modified_micros: int | None


class DeferredEntry(NamedTuple):
    """A directory entry whose metadata lookup is deferred to another task."""

    name: str


class NameRange(NamedTuple):
    """A lexicographic range of entry names, from ``after`` (exclusive) to ``until`` (inclusive, or unbounded if None)."""

    after: str = ""
    until: str | None = None


class ArrowStorage:
    """Backend for any file system supported by Arrow. Used by tasks, which cannot call the JVM."""

    takes_parts = False

    def __init__(self, root: str) -> None:
        self.root = root
        # Object stores need no parent directories, and a file only becomes visible once its upload completes.
        self.is_object_store = root.partition(":")[0] in _OBJECT_STORES
        self._connection = (pafs.LocalFileSystem(), "") if root == LOCAL_ROOT else None

    def _find(self, path: str) -> tuple[pafs.FileSystem, str]:
        if self._connection is None:
            scheme, _, authority = self.root.partition(":")
            self._connection = pafs.FileSystem.from_uri(
                f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority or '//'}/"
            )
        filesystem, base_path = self._connection
        return filesystem, base_path.rstrip("/") + path

    def status(self, path: str) -> DirectoryEntry | None:
        filesystem, path = self._find(path)
        info = filesystem.get_file_info(path)
        return (
            None
            if info.type == pafs.FileType.NotFound
            else _entry_from_arrow_info(info)
        )

    def entries(self, path: str) -> Iterator[DirectoryEntry]:
        filesystem, path = self._find(path)
        return map(
            _entry_from_arrow_info, filesystem.get_file_info(pafs.FileSelector(path))
        )

    def page(
        self, path: str, name_range: NameRange, page_size: int
    ) -> Iterator[DirectoryEntry | DeferredEntry | NameRange]:
        """List about ``page_size`` entries of a directory, followed by work items covering the remainder.

        Arrow does not support pagination, so this implementation returns all entries.
        """
        return self.entries(path)

    def begin_upload(self, path: str, draft: str) -> Upload:
        return StreamedUpload(self, path, draft)

    def open(self, path: str) -> pa.NativeFile:
        filesystem, path = self._find(path)
        return filesystem.open_input_file(path)

    def read(self, path: str, offset: int) -> bytes:
        with self.open(path) as source:
            source.seek(offset)
            return source.read()

    def write(self, path: str, chunks: Iterable[bytes | pa.Buffer]) -> None:
        filesystem, path = self._find(path)
        with filesystem.open_output_stream(path, compression=None) as sink:
            for chunk in chunks:
                sink.write(chunk)

    def move(self, path: str, target: str) -> None:
        (filesystem, path), (_, target) = self._find(path), self._find(target)
        filesystem.move(path, target)

    def make_folder(self, path: str) -> None:
        filesystem, path = self._find(path)
        filesystem.create_dir(path)

    def remove_folder(self, path: str) -> None:
        filesystem, path = self._find(path)
        filesystem.delete_dir(path)


class MountedStorage(ArrowStorage):
    """Backend for a file system that is mounted on every node."""

    takes_parts = True

    def entry(self, path: str) -> DirectoryEntry:
        """Return the directory entry for a path. Unlike Arrow, this does not follow symlinks to directories."""
        return _entry_from_mounted_path(path.rpartition("/")[2], path)

    def entries(self, path: str) -> Iterator[DirectoryEntry]:
        with os.scandir(path) as listing:
            yield from (self.entry(item.path) for item in listing)

    def page(
        self, path: str, name_range: NameRange, page_size: int
    ) -> Iterator[DirectoryEntry | DeferredEntry]:
        """Stat the first ``page_size`` entries and defer the rest to other tasks.

        Streaming the unordered names is cheap, but each stat call costs a round trip.
        """
        with os.scandir(path) as listing:
            for index, item in enumerate(listing):
                yield (
                    _entry_from_mounted_path(item.name, item.path)
                    if index < page_size
                    else DeferredEntry(item.name)
                )

    def begin_upload(self, path: str, draft: str) -> Upload:
        return MountedUpload(self, path, draft)


class S3Storage(ArrowStorage):
    """Backend for an S3 bucket. Uses ``boto3`` for paginated listing and multipart upload, which Arrow lacks."""

    takes_parts = True

    def __init__(self, root: str) -> None:
        super().__init__(root)
        self.bucket = root.partition("://")[2]
        self._client = None

    def __reduce__(self) -> tuple:
        return type(self), (self.root,)

    def client(self) -> Any:
        """Return this process's S3 client. Like Arrow, it reads its endpoint and credentials from the environment."""
        self._client = self._client or import_module("boto3").Session().client("s3")
        return self._client

    def entries(self, path: str) -> Iterator[DirectoryEntry]:
        return (entry for _, entry in self._in_order(path, NameRange()))

    def page(
        self, path: str, name_range: NameRange, page_size: int
    ) -> Iterator[DirectoryEntry | NameRange]:
        """List up to ``page_size`` entries, then split the remainder into ranges that can be listed in parallel.

        This relies on S3 listing keys in order from any start key.
        """
        listing = self._in_order(path, name_range)
        first_key = None
        last_key = ""
        for last_key, entry in islice(listing, page_size):
            first_key = first_key or last_key
            yield entry
        if next(listing, None):
            yield from _split_name_range(
                NameRange(last_key, name_range.until),
                depth=len(os.path.commonprefix([first_key, last_key])),
            )

    def _in_order(
        self, path: str, name_range: NameRange
    ) -> Iterator[tuple[str, DirectoryEntry]]:
        """Yield ``(sort key, entry)`` pairs in key order. A directory's sort key ends in a slash."""
        prefix = f"{path}/".lstrip("/")
        request = {
            "Bucket": self.bucket,
            "Prefix": prefix,
            "Delimiter": "/",
            "StartAfter": prefix + name_range.after,
        }
        for response in (
            self.client().get_paginator("list_objects_v2").paginate(**request)
        ):
            metadata_by_key = {
                item["Prefix"]: (False, None, None)
                for item in response.get("CommonPrefixes", ())
            }
            for item in response.get("Contents", ()):
                metadata_by_key[item["Key"]] = (
                    True,
                    item["Size"],
                    round(item["LastModified"].timestamp() * 1e6),
                )
            for key, metadata in sorted(
                (key.removeprefix(prefix), metadata)
                for key, metadata in metadata_by_key.items()
            ):
                if name_range.until is not None and key > name_range.until:
                    return
                if key > name_range.after:
                    yield key, DirectoryEntry(key.removesuffix("/"), *metadata)

    def begin_upload(self, path: str, draft: str) -> Upload:
        return MultipartUpload(self, path)


def _split_name_range(name_range: NameRange, depth: int) -> Iterator[NameRange]:
    """Split a range at every letter and digit in each position up to ``depth``, where the listed names first differ."""
    after, until = name_range
    candidates = {
        after[:length] + char
        for length in range(depth + 1)
        for char in string.digits + string.ascii_letters
    }
    split_points = sorted(
        point
        for point in candidates
        if after < point and (until is None or point < until)
    )
    return map(NameRange, [after, *split_points], [*split_points, until])


def direct_storage(root: str) -> ArrowStorage:
    """Return the most capable backend for ``root`` that does not require the JVM."""
    if root.partition(":")[0] in _S3_SCHEMES and find_spec("boto3"):
        return S3Storage(root)
    return (
        MountedStorage(LOCAL_ROOT)
        if root.startswith(LOCAL_ROOT)
        else ArrowStorage(root)
    )


class HadoopStorage:
    """Backend that goes through the driver's JVM, using the same connectors and credentials as Spark.

    Unlike Arrow, it can rename directories on object stores. When pickled for a task, it becomes a ``direct_storage``.
    PySpark has no public API for Hadoop file systems, so this is the only class that accesses its Py4J gateway.
    """

    # Hadoop's connectors emulate directories on every store.
    is_object_store = False

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self._gateway = spark.sparkContext._gateway
        self._path_class = self._gateway.jvm.org.apache.hadoop.fs.Path
        self._filesystem = self._path("/").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __reduce__(self) -> tuple:
        return direct_storage, (self.root,)

    def _path(self, path: str) -> JavaObject:
        return self._path_class(self.root + path)

    def status(self, path: str) -> DirectoryEntry | None:
        hadoop_path = self._path(path)
        return (
            _entry_from_hadoop_status(self._filesystem.getFileStatus(hadoop_path))
            if self._filesystem.exists(hadoop_path)
            else None
        )

    def entries(self, path: str) -> Iterator[DirectoryEntry]:
        return map(
            _entry_from_hadoop_status, self._filesystem.listStatus(self._path(path))
        )

    def read(self, path: str, offset: int) -> bytes:
        with closing(self._filesystem.open(self._path(path))) as source:
            source.seek(offset)
            return bytes(source.readAllBytes())

    def write(self, path: str, chunks: Iterable[bytes | pa.Buffer]) -> None:
        with closing(self._filesystem.create(self._path(path))) as sink:
            for chunk in chunks:
                sink.write(bytearray(chunk))

    def move(self, path: str, target: str) -> None:
        # If the target is an existing directory, Hadoop would move the source inside it.
        if self.status(target) or not self._filesystem.rename(
            self._path(path), self._path(target)
        ):
            raise OSError(f"cannot rename {self.root}{path} to {self.root}{target}")

    def make_folder(self, path: str) -> None:
        self._filesystem.mkdirs(self._path(path))

    def remove_folder(self, path: str) -> None:
        self._filesystem.delete(self._path(path), True)

    def resolve(self, path: str) -> str:
        """Resolve a path through any mount table to its underlying URI. The path does not need to exist."""
        existing_path = path
        while existing_path and not self._filesystem.exists(self._path(existing_path)):
            existing_path = existing_path.rpartition("/")[0]
        return (
            self._filesystem.resolvePath(self._path(existing_path or "/"))
            .toString()
            .rstrip("/")
            + path[len(existing_path) :]
        )

    def concatenate(self, paths: Sequence[str], target: str) -> bool:
        """Concatenate files server-side into a new file, possibly deleting the sources. Return False if unsupported.

        The target is created empty because some stores append to it while others overwrite it.
        """
        # HDFS only concatenates files in the same directory. Object stores have no such limit, and rename by copying.
        in_place = self.root.partition(":")[0] in _OBJECT_STORES
        temp_paths = (
            {}
            if in_place
            else {path: f"{target}.{index}" for index, path in enumerate(paths)}
        )
        self.write(target, [])
        for path, temp_path in temp_paths.items():
            self.move(path, temp_path)
        sources = self._gateway.new_array(self._path_class, len(paths))
        for index, path in enumerate(paths):
            sources[index] = self._path(temp_paths.get(path, path))
        try:
            self._filesystem.concat(self._path(target), sources)
        except UnsupportedOperationException:
            for path, temp_path in temp_paths.items():
                self.move(temp_path, path)
            return False
        return True


def _entry_from_mounted_path(name: str, path: str) -> DirectoryEntry:
    status = os.lstat(path)
    if stat.S_ISLNK(status.st_mode) and os.path.isfile(path):
        status = os.stat(path)
    is_file = not stat.S_ISDIR(status.st_mode)
    return DirectoryEntry(
        name, is_file, status.st_size if is_file else None, status.st_mtime_ns // 1000
    )


def _entry_from_arrow_info(info: pafs.FileInfo) -> DirectoryEntry:
    return DirectoryEntry(
        info.base_name, info.is_file, info.size, info.mtime_ns and info.mtime_ns // 1000
    )


def _entry_from_hadoop_status(status: JavaObject) -> DirectoryEntry:
    name = status.getPath().getName()
    is_file = not status.isDirectory()
    return DirectoryEntry(
        name,
        is_file,
        status.getLen() if is_file else None,
        status.getModificationTime() * 1000,
    )
