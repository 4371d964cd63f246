"""Atomic writes to file-based tables.

Spark's overwrite mode deletes before it writes, and its append mode exposes files one by one, so a failed
job leaves a partially written table. Here, each load writes to a new folder and commits by adding a small
version file that lists the active folders. Readers use the latest version file. Data is never
overwritten, so an existing DataFrame keeps a consistent snapshot while later loads commit.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from slabhouse.folder import Folder

# Maps each table partition to the names of the loads that contain its rows.
Partitions = dict[str, list[str]]


class LoadConflict(RuntimeError):
    """A concurrent run modified the table during this load. Nothing was committed; retry the job."""


@dataclass(frozen=True)
class Version:
    """A snapshot of each table's partitions after `number` commits."""

    number: int
    tables: dict[str, Partitions]


@dataclass(frozen=True)
class PendingLoad:
    """An uncommitted load, with its output folder and the version it will commit."""

    folder: Folder
    version: Version


@dataclass(frozen=True)
class TransactionLog:
    """The commit log for one table, or for several tables that must be updated atomically."""

    folder: Folder

    @property
    def _versions(self) -> Folder:
        return self.folder / "versions"

    def latest(self) -> Version:
        """Return the latest committed version, or an empty version 0 before the first commit."""
        versions = self._versions
        if name := versions.last_name("*.json"):
            return Version(
                int(name.removesuffix(".json")), json.loads(versions.read_file(name))
            )
        return Version(0, {})

    def superseded_versions(self) -> list[str]:
        """Return the paths of all version files except the latest. These files are no longer read."""
        return [
            (self._versions / name).path for name in self._versions.names("*.json")[:-1]
        ]

    def names_up_to(self, version: Version) -> list[str]:
        """Return the names of loads that had committed, or could no longer commit, as of `version`."""
        return [
            name
            for name in self.folder.names("load-*")
            if int(name.split("-")[1]) <= version.number
        ]

    @contextmanager
    def begin(self, outer_load: PendingLoad | None = None) -> Iterator[PendingLoad]:
        """Begin a load that commits when the block exits successfully, or reuse `outer_load` if given."""
        if outer_load:
            yield outer_load
            return
        base_version = self.latest()
        version = Version(base_version.number + 1, dict(base_version.tables))
        load = PendingLoad(
            self.folder / f"load-{version.number:010d}-{uuid.uuid4().hex[:12]}", version
        )
        try:
            yield load
        except Exception:
            load.folder.remove()
            raise
        if version.tables == base_version.tables:
            load.folder.remove()
        else:
            self._land(load)

    def _land(self, load: PendingLoad) -> None:
        number = load.version.number
        manifest = json.dumps(load.version.tables)
        if self.latest().number >= number or not self._versions.create_file(
            f"{number:010d}.json", manifest
        ):
            load.folder.remove()
            raise LoadConflict(
                f"{self.folder.path} was loaded by another run in the meantime"
            )
