"""Path utilities for any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timedelta
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import SparkSession

_STAGING = "_staging-"
_DRAFT = "_draft-"

# Matches the names of uncommitted directories and files, whether written by this library or by Spark.
UNFINISHED = rf"(?:{_STAGING}|{_DRAFT})[^/.]+|_temporary"


class DirectoryEntry(NamedTuple):
    """A directory listing entry. Files have a size, a UTC modification time and an optional ETag or checksum."""

    name: str
    is_folder: bool
    size: int = 0
    modified: datetime | None = None
    tag: str | None = None


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@lru_cache(maxsize=4)
def _get_hadoop_handles(spark: SparkSession) -> tuple:
    return (
        getattr(spark._jvm, "org.apache.hadoop.fs.Path"),
        spark._jsparkSession.sessionState().newHadoopConf(),
    )


def _entry_from_status(status, get_tag: Callable | None) -> DirectoryEntry:
    name = status.getPath().getName()
    if status.isDirectory():
        return DirectoryEntry(name, True)
    modified = datetime(1970, 1, 1) + timedelta(
        milliseconds=status.getModificationTime()
    )
    return DirectoryEntry(
        name, False, status.getLen(), modified, get_tag and get_tag(status)
    )


class Location:
    """A file or directory accessed with the session's Hadoop configuration and credentials.

    Intended for listings, renames and small metadata files. Table data is read and written by Spark jobs.
    """

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._path_class, hadoop_conf = _get_hadoop_handles(spark)
        hadoop_path = self._path_class(str(path))
        self._system = hadoop_path.getFileSystem(hadoop_conf)
        self.url: str = self._system.makeQualified(hadoop_path).toString().rstrip("/")

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child.url = f"{self.url}/{name}".rstrip("/")
        return child

    def __str__(self) -> str:
        return self.url

    @staticmethod
    def uri_of(spark: SparkSession, url: str) -> str:
        """Convert a fully qualified URL to the percent-encoded form reported by Spark scans."""
        return _get_hadoop_handles(spark)[0](url).toUri().toString()

    @property
    def exact(self) -> str:
        """The glob-escaped path to pass to Spark readers."""
        return escape_glob_path(self.url)

    @property
    def _path(self):
        return self._path_class(self.url + "/")

    def settings(self, prefix: str) -> dict[str, str]:
        """Return the session's Hadoop properties that start with ``prefix``, with the prefix stripped from the keys."""
        return dict(_get_hadoop_handles(self.spark)[1].getPropsWithPrefix(prefix))

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def entries(self, with_tags: bool = False) -> list[DirectoryEntry]:
        """List direct children, including hidden and empty files. Return an empty list if this is not a directory."""
        if not self._system.isDirectory(self._path):
            return []
        get_tag = self._tag_reader() if with_tags else None
        return [
            _entry_from_status(status, get_tag)
            for status in self._system.listStatus(self._path)
        ]

    def entry(self) -> DirectoryEntry | None:
        """Return the entry for this path, or ``None`` if it does not exist."""
        return (
            _entry_from_status(self._system.getFileStatus(self._path), None)
            if self.exists()
            else None
        )

    def _tag_reader(self) -> Callable | None:
        """Return a function that gets a file's ETag or checksum without reading it, or ``None`` if unsupported."""
        if self._system.hasPathCapability(self._path, "fs.capability.etags.available"):
            return lambda status: status.getEtag()
        if self._system.hasPathCapability(self._path, "fs.capability.paths.checksums"):
            return (
                lambda status: (
                    checksum := self._system.getFileChecksum(status.getPath())
                )
                and checksum.toString()
            )
        return None

    def read_bytes(self, max_bytes: int = 2**31 - 1) -> bytes:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readNBytes(max_bytes))

    def create(self, content: str | bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_file = copy.copy(self)
        temp_file.url = f"{self.url.rpartition('/')[0]}/{_DRAFT}{uuid.uuid4().hex}"
        with closing(self._system.create(temp_file._path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. An existing target is never overwritten."""
        destination = target._path
        if self._system.exists(destination):
            raise FileExistsError(target.url)
        parent = destination.getParent()
        if not self._system.exists(parent):
            self._system.mkdirs(parent)
        if not self._system.rename(self._path, destination):
            raise OSError(f"could not move {self} to {target}")

    def set_aside(self, root: Location) -> None:
        """Archive any existing content under ``superseded/`` in ``root``, freeing this path for a newer version."""
        if self.exists():
            self.move_to(
                root / f"superseded/{uuid.uuid4().hex}{self.url.removeprefix(root.url)}"
            )

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a unique hidden staging subdirectory. Anything left in it is deleted on exit."""
        staging_dir = self / f"{_STAGING}{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._system.delete(staging_dir._path, True)

    def abandoned_staging(self) -> list[Location]:
        """List staging subdirectories orphaned by killed runs. Assumes no active run is using this directory."""
        statuses = self._system.globStatus(
            self._path_class(f"{self.exact}/{_STAGING}*")
        )
        return [self / status.getPath().getName() for status in statuses]
