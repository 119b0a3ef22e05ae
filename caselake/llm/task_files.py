"""File access from within tasks, using the Spark session's storage configuration.

Spark's readers cannot fetch byte ranges, and Python tasks cannot call Hadoop file systems. Tasks therefore use Arrow
file systems, configured with the session's S3 endpoint, region and credentials, or its HDFS name services.
Other storage backends and Java-based credential providers require configuration in the executor environment.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from urllib.parse import quote, urlsplit

from pyarrow import fs

from caselake.storage.location import Location

S3_SCHEMES = ("s3", "s3a")
HADOOP_SCHEMES = ("hdfs", "viewfs")
# Maps Hadoop ``fs.s3a.*`` settings to the equivalent Arrow options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


@dataclass(frozen=True)
class TaskFolder:
    """A folder's Hadoop URL and Arrow file system options. Unlike a ``Location``, it can be serialized for a task."""

    url: str
    options: dict = field(repr=False)

    @classmethod
    def of(cls, folder: Location) -> TaskFolder:
        scheme, authority, *_ = urlsplit(folder.url)
        if scheme in S3_SCHEMES:
            return cls(folder.url, s3_options(folder.settings("fs.s3a."), authority))
        if scheme in HADOOP_SCHEMES:
            prefixes = ("dfs.", "fs.viewfs.")
            settings = {
                prefix + name: value
                for prefix in prefixes
                for name, value in folder.settings(prefix).items()
            }
            return cls(
                folder.url,
                {"host": f"{scheme}://{authority}", "port": 0, "extra_conf": settings},
            )
        return cls(folder.url, {})

    def connect(self) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system and the folder's path within it. Hadoop URLs are not percent-encoded."""
        scheme, _, rest = self.url.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), "/" + rest.lstrip("/")
        authority_and_path = rest.removeprefix("//")
        authority, _, path = authority_and_path.partition("/")
        if scheme in S3_SCHEMES:
            has_region_or_endpoint = self.options.keys() & {
                "region",
                "endpoint_override",
            }
            region_option = (
                {}
                if has_region_or_endpoint
                else {"region": fs.resolve_s3_region(authority)}
            )
            return fs.S3FileSystem(**self.options, **region_option), authority_and_path
        if scheme in HADOOP_SCHEMES:
            return fs.HadoopFileSystem(**self.options), f"/{path}"
        return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


def s3_options(settings: dict[str, str], bucket: str) -> dict[str, str]:
    """Convert ``fs.s3a.*`` settings to Arrow options for a bucket. Per-bucket settings take precedence."""

    def get_setting(name: str) -> str:
        return settings.get(f"bucket.{bucket}.{name}", settings.get(name, "")).strip()

    options = {
        option: get_setting(name)
        for name, option in _S3_OPTIONS.items()
        if get_setting(name)
    }
    return options | {
        "scheme": (
            "http"
            if get_setting("connection.ssl.enabled").lower() == "false"
            else "https"
        )
    }
