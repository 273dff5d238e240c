"""Write one file from many tasks. The driver starts an upload, tasks upload its parts, and the driver completes it.

The file is not visible at its final path until then. Uploading a part again overwrites it, so tasks are safe to retry.
"""

from __future__ import annotations

import os
import shutil
from collections.abc import Sequence
from functools import partial
from typing import TYPE_CHECKING, BinaryIO

if TYPE_CHECKING:
    from cohortframe.sources.storage import ArrowStorage, S3Storage

COPY_BUFFER_BYTES = 8 << 20


class StreamedUpload:
    """Single-part upload for stores that only accept a file as one stream. Writes a staging file, then renames it."""

    most_parts = 1

    def __init__(self, storage: ArrowStorage, path: str, draft: str) -> None:
        self._storage = storage
        self._path = path
        self._draft = draft

    def put_part(self, part_number: int, offset: int, content: BinaryIO) -> str:
        """Upload part ``part_number`` (1-based), which starts at byte ``offset``. Return its ETag (empty except on S3)."""
        self._storage.write(
            self._draft, iter(partial(content.read, COPY_BUFFER_BYTES), b"")
        )
        return ""

    def complete(self, etags: Sequence[str]) -> None:
        """Commit the file to its final path, given the ETags of all its parts in order."""
        self._storage.move(self._draft, self._path)

    def abort(self) -> None:
        """Abort the upload. This is a no-op, as the staging file is deleted with the run's staging directory."""


class MountedUpload(StreamedUpload):
    """Upload for mounted file systems, where tasks write their parts in parallel at offsets in one staging file."""

    most_parts = 100_000

    def __init__(self, storage: ArrowStorage, path: str, draft: str) -> None:
        super().__init__(storage, path, draft)
        storage.write(draft, [])

    def put_part(self, part_number: int, offset: int, content: BinaryIO) -> str:
        with open(self._draft, "r+b") as staging_file:
            staging_file.seek(offset)
            shutil.copyfileobj(content, staging_file, COPY_BUFFER_BYTES)
            staging_file.flush()
            os.fsync(staging_file)
        return ""


class MultipartUpload:
    """S3 multipart upload, where the parts are stored and assembled server-side."""

    most_parts = 10_000

    def __init__(self, storage: S3Storage, path: str) -> None:
        self._storage = storage
        self._address = {"Bucket": storage.bucket, "Key": path.removeprefix("/")}
        self._address["UploadId"] = storage.client().create_multipart_upload(
            **self._address
        )["UploadId"]

    def put_part(self, part_number: int, offset: int, content: BinaryIO) -> str:
        return self._storage.client().upload_part(
            **self._address, PartNumber=part_number, Body=content
        )["ETag"]

    def complete(self, etags: Sequence[str]) -> None:
        parts = [
            {"PartNumber": part_number, "ETag": etag}
            for part_number, etag in enumerate(etags, start=1)
        ]
        self._storage.client().complete_multipart_upload(
            **self._address, MultipartUpload={"Parts": parts}
        )

    def abort(self) -> None:
        self._storage.client().abort_multipart_upload(**self._address)


Upload = StreamedUpload | MultipartUpload
