"""Manifest-based table versioning.

Each write goes to a new ``version=N`` folder and is then committed by adding a small manifest that
lists all of the table's active folders. Readers use the latest manifest, so they never see partial
writes, and earlier versions remain readable. All files are immutable.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from cargorisk.sources import filesystem

VERSION = "version"
NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_FILE_NAME = "manifest.json"


@dataclass(frozen=True)
class Manifest:
    """A table snapshot: ``folders``, oldest first, and metadata (``notes``) for the next write."""

    version: int = 0
    folders: Sequence[str] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Versions:
    """A table's version history, backed by a data folder and a manifest folder."""

    spark: SparkSession
    data: str
    manifests: str

    def newest(self) -> Manifest | None:
        """Return the latest committed manifest, or None if the table was never written."""
        versions = sorted(self._listed(self.manifests), reverse=True)
        committed = (
            n for n in versions if filesystem.exists(self.spark, self._path(n))
        )
        return next(map(self.at, committed), None)

    def at(self, version: int) -> Manifest:
        """Read the manifest for the given version."""
        return Manifest(
            **json.loads(filesystem.read_bytes(self.spark, self._path(version)))
        )

    def unused(self) -> int:
        """Return a version number above all existing ones, including those of failed writes."""
        return (
            max(self._listed(self.data) + self._listed(self.manifests), default=0) + 1
        )

    def commit(self, manifest: Manifest) -> None:
        """Write a manifest atomically, making it the current version."""
        content = json.dumps(asdict(manifest)).encode()
        filesystem.write_bytes(self.spark, self._path(manifest.version), content)

    def sql_filter(self, partition_col: str | None) -> str:
        """Build a SQL partition filter that selects the folders active at query time."""
        manifest_source = f"binaryFile.`{self.manifests}`"
        folders_sql = f"""SELECT from_json(string(content), 'folders ARRAY<STRING>').folders
            FROM {manifest_source} WHERE {VERSION} = (SELECT max({VERSION}) FROM {manifest_source})"""
        suffix = f" || '/{partition_col}=' || coalesce(string({partition_col}), '{NULL_DATE_PARTITION}')"
        return f"array_contains(({folders_sql}), '{VERSION}=' || {VERSION}{suffix if partition_col else ''})"

    def _listed(self, folder: str) -> list[int]:
        names = filesystem.list_names(self.spark, folder)
        return [version_of(name) for name in names if name.startswith(f"{VERSION}=")]

    def _path(self, version: int) -> str:
        return f"{self.manifests}/{VERSION}={version}/{_FILE_NAME}"


def version_of(folder: str) -> int:
    """Parse the version number from a folder path listed in a manifest."""
    return int(folder.partition("/")[0].removeprefix(f"{VERSION}="))


def date_of(folder: str) -> dt.date | None:
    """Parse the date from a partition path, returning None for the null partition."""
    value = folder.rpartition("=")[2]
    return None if value == NULL_DATE_PARTITION else dt.date.fromisoformat(value)
