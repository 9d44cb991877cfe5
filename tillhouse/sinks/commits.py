"""Commit log that tracks the data directories in each table version."""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from tillhouse.sinks.folder import Folder, unique_name

_COMMITS = "_commits"


@dataclass(frozen=True)
class BatchId:
    """A micro-batch identifier. ``stream`` is stable for the lifetime of the stream's checkpoint."""

    stream: str
    number: int


@dataclass(frozen=True)
class Part:
    """The data directory produced by a single write.

    Attributes:
        sizes: Size in bytes of each live partition directory. Unpartitioned data uses the empty string as its key.
        level: The number of times its rows have been compacted with those of other writes.
    """

    folder: str
    sizes: dict[str, int]
    level: int = 0


@dataclass(frozen=True)
class Commit:
    """One version of a table.

    Attributes:
        parts: The data directories in this version.
        loaded: The directories of the last full load, which are retained even after compaction.
        loaded_version: The version created by the last full load.
        batches: The last batch committed by each stream.
        notes: Writer-defined metadata committed together with the data.
    """

    version: int = 0
    parts: list[Part] = field(default_factory=list)
    loaded: list[Part] = field(default_factory=list)
    loaded_version: int = 0
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)


class CommitLog:
    """A single-writer log of numbered JSON files in ``_commits``. The highest is the current table version."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._known = Commit()

    def head(self) -> Commit:
        """Return the latest commit, using exponential search to avoid listing an ever-growing directory."""
        commit = self._known
        version, step = commit.version, 1
        while step:
            if self._folder.holds(_commit_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != commit.version:
            payload = json.loads(self._folder.read(_commit_file_name(version)))
            parts = {
                name: [Part(**part) for part in payload[name]]
                for name in ("parts", "loaded")
            }
            self._known = commit = Commit(**payload | parts)
        return commit

    def append(self, base: Commit, **updates) -> None:
        """Commit the version after ``base``. Fails if a concurrent writer has already committed that version."""
        commit = replace(base, version=base.version + 1, **updates)
        temp_path = f"{_COMMITS}/{unique_name('draft')}"
        self._folder.write(temp_path, json.dumps(asdict(commit)).encode())
        self._folder.adopt(self._folder / temp_path, _commit_file_name(commit.version))
        self._known = commit

    def new_folder(self) -> str:
        """Return a unique data directory name for the next commit."""
        return unique_name(f"part-{self.head().version + 1:012d}")

    def obsolete_folders(self) -> list[str]:
        """List unreferenced directories from earlier versions and failed writes, excluding in-progress writes."""
        head = self.head()
        referenced = {part.folder for part in (*head.parts, *head.loaded)}
        candidates = [
            name
            for name in self._folder.names()
            if "part-" < name < f"part-{head.version + 1:012d}"
        ]
        return [self._folder / name for name in candidates if name not in referenced]


def commit_logs(spark: SparkSession, patterns: Iterable[str]) -> Iterator[CommitLog]:
    """Yield the commit logs of tables whose paths match any of the glob ``patterns``."""
    for pattern in patterns:
        for path in Folder(spark, pattern).glob(_COMMITS):
            yield CommitLog(Folder(spark, path.removesuffix(_COMMITS)))


def _commit_file_name(version: int) -> str:
    return f"{_COMMITS}/{version:012d}.json"
