"""A fake object store backed by a local directory that emulates S3 multipart uploads and paginated listings."""

from __future__ import annotations

import hashlib
import os
import sys
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.fs as pafs
from pyspark import TaskContext, cloudpickle

from cohortframe.sources.storage import ArrowStorage, S3Storage

MIN_PART_BYTES = 400
KEYS_PER_PAGE = 7


class FakeWholeFileStore(ArrowStorage):
    """A store without multipart upload support. Its root is the state directory for ``FakeS3Client``."""

    def _find(self, path):
        return pafs.LocalFileSystem(), path


class FakeS3Storage(FakeWholeFileStore, S3Storage):
    def client(self):
        return FakeS3Client(Path(self.bucket))


class FakeS3Client:
    """A fake S3 client whose keys are paths relative to the filesystem root.

    Marker files in the state directory make part uploads fail: ``flaky`` on a task's first attempt, ``down`` always.
    """

    def __init__(self, state_dir: Path) -> None:
        self._records = state_dir

    def create_multipart_upload(self, **request):
        (upload_dir := self._records / f"upload-{uuid.uuid4().hex}").mkdir()
        return {"UploadId": str(upload_dir)}

    def upload_part(self, **request):
        body = request["Body"]
        attempt = TaskContext.get().attemptNumber()
        n_bytes = body.seek(0, os.SEEK_END) - body.seek(0)
        content = body.read()
        part_path = Path(request["UploadId"], f"part-{request['PartNumber']}")
        assert len(content) == n_bytes
        if (self._records / "down").exists() or (
            (self._records / "flaky").exists() and attempt == 0
        ):
            part_path.write_bytes(content[:3])
            raise ConnectionError("the connection was reset")
        part_path.write_bytes(content)
        return {"ETag": hashlib.sha256(content).hexdigest()}

    def complete_multipart_upload(self, **request):
        parts = request["MultipartUpload"]["Parts"]
        contents = [
            Path(request["UploadId"], f"part-{part['PartNumber']}").read_bytes()
            for part in parts
        ]
        assert [part["ETag"] for part in parts] == [
            hashlib.sha256(content).hexdigest() for content in contents
        ]
        assert all(len(content) >= MIN_PART_BYTES for content in contents[:-1])
        Path("/", request["Key"]).write_bytes(b"".join(contents))

    def abort_multipart_upload(self, **request):
        Path(request["UploadId"], "aborted").touch()

    def get_paginator(self, _operation):
        return self

    def paginate(self, **request):
        prefix = request["Prefix"]
        paths = {
            prefix + path.name + "/" * path.is_dir(): path
            for path in Path("/", prefix).iterdir()
        }
        keys = sorted(key for key in paths if key > request["StartAfter"])
        for start in range(0, len(keys), KEYS_PER_PAGE):
            page = {"CommonPrefixes": [], "Contents": []}
            for key in keys[start : start + KEYS_PER_PAGE]:
                if key.endswith("/"):
                    page["CommonPrefixes"].append({"Prefix": key})
                else:
                    last_modified = datetime.fromtimestamp(
                        paths[key].stat().st_mtime, UTC
                    )
                    page["Contents"].append(
                        {
                            "Key": key,
                            "Size": paths[key].stat().st_size,
                            "LastModified": last_modified,
                        }
                    )
            yield page


cloudpickle.register_pickle_by_value(sys.modules[__name__])
