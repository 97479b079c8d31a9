"""Multi-member gzip files on shared storage, which tasks append to and read by byte range."""

import re
import uuid
import zlib
from collections import OrderedDict
from dataclasses import dataclass
from typing import Self

from pyarrow import fs
from pyspark.sql import SparkSession

from gridpanel.storage.files import FileSystemClient

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_OPEN_FILES = 8


@dataclass(frozen=True)
class SharedFolder:
    """A folder identified by its fully qualified URI, so that tasks and Spark resolve it to the same location."""

    address: str

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> Self:
        return cls(FileSystemClient(spark, folder).qualified(folder))

    def open(self) -> tuple[fs.FileSystem, str]:
        """Return the PyArrow filesystem and the folder's path within it."""
        if self.address.startswith("file:"):
            return fs.LocalFileSystem(), self.address.removeprefix("file:")
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", self.address))


class MemberWriter:
    """Writes gzip members to a uniquely named file, so that attempts of the same task never collide.

    The file is committed only once its task succeeds and reports the name. Files from failed attempts are never read.
    """

    def __init__(self, folder: SharedFolder, suffix: str, level: int):
        filesystem, path = folder.open()
        filesystem.create_dir(path)
        self.name = uuid.uuid4().hex + suffix
        self.size = 0
        self._level = level
        self._stream = filesystem.open_output_stream(
            f"{path}/{self.name}", compression=None, buffer_size=1 << 20
        )

    def append(self, content: bytes) -> tuple[int, int]:
        """Append ``content`` as a gzip member, and return its byte offset and compressed length."""
        offset = self.size
        self.size += self._stream.write(
            zlib.compress(content, self._level, _GZIP_WBITS)
        )
        return offset, self.size - offset

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._stream.close()


class MemberReader:
    """Reads gzip members from a folder's files, keeping an LRU cache of open file handles."""

    def __init__(self, folder: SharedFolder):
        self._system, self._path = folder.open()
        self._open = OrderedDict()

    def read(self, file_name: str, offset: int, length: int) -> bytes:
        """Read and decompress one member. Raises ``zlib.error`` if it is corrupt or truncated."""
        if file_name not in self._open:
            if len(self._open) == _MAX_OPEN_FILES:
                self._open.popitem(last=False)[1].close()
            self._open[file_name] = self._system.open_input_file(
                f"{self._path}/{file_name}"
            )
        self._open.move_to_end(file_name)
        return zlib.decompress(
            self._open[file_name].read_at(length, offset), _GZIP_WBITS
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for file in self._open.values():
            file.close()
