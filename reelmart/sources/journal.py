"""A durable commit log of completed writes.

Each write goes to a new folder and is committed only once the journal records that folder. Partial
output from an interrupted attempt is therefore never read and needs no cleanup.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from threading import RLock
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from reelmart.sources.folders import Folder, make_unique_path

MARKERS_PER_PAGE = 64
_ADDS, _REPLACES, _REPLACES_BY_PARTS = "012"


@dataclass(frozen=True)
class JournalEntry:
    """A committed write. If `replaces` is set, it supersedes all earlier entries."""

    number: int
    label: str
    folder: str
    replaces: bool = False


class Journal:
    """A commit log encoded in marker file names under `root`. One application may write at a time.

    Markers are grouped into page folders. Once loaded, the journal lists only the last page.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root, self._spark = root, spark
        self._page = Folder(spark, f"{root}/_journal")
        self._markers = 0
        self._entries: list[JournalEntry] = []
        self._by_label: dict[str, JournalEntry] = {}
        self._lock = RLock()

    def fresh_folder(self, prefix: str = "data") -> str:
        """Return a unique output path for the next write attempt."""
        return make_unique_path(self.root, prefix)

    def entries(self) -> list[JournalEntry]:
        """Return all entries, oldest first."""
        with self._lock:
            self._catch_up()
            return list(self._entries)

    def find(self, label: str) -> JournalEntry | None:
        """Return the entry with this label, or None if that write was not committed."""
        with self._lock:
            self._catch_up()
            return self._by_label.get(label)

    def record(self, label: str, folder: str, replaces: bool = False) -> None:
        """Commit a folder, which must be a direct child of `root`."""
        self._mark(label, folder, _REPLACES if replaces else _ADDS)

    def restate(self, label: str, folders: Sequence[str]) -> None:
        """Atomically supersede all entries with one entry per given folder under `root`."""
        manifest_path = self.fresh_folder("parts")
        manifest = Folder(self._spark, manifest_path)
        for folder in folders:
            manifest.add_marker(quote(folder.removeprefix(f"{self.root}/"), safe=""))
        self._mark(label, manifest_path, _REPLACES_BY_PARTS)

    def _mark(self, label: str, folder: str, operation: str) -> None:
        with self._lock:
            self._catch_up()
            fields = [
                f"{len(self._entries) + 1:010d}",
                label,
                folder.rpartition("/")[2],
                operation,
            ]
            marker_name = "+".join(quote(field, safe="") for field in fields)
            self._page.add_marker(marker_name)
            self._take_in(marker_name)

    def _catch_up(self) -> None:
        while self._page.count() > (loaded_count := self._markers % MARKERS_PER_PAGE):
            for marker_name in self._page.names()[loaded_count:]:
                self._take_in(marker_name)

    def _take_in(self, marker_name: str) -> None:
        first_number, label, folder, operation = map(unquote, marker_name.split("+"))
        folders = [folder]
        if operation == _REPLACES_BY_PARTS:
            folders = map(unquote, Folder(self._spark, f"{self.root}/{folder}").names())
        for i, subfolder in enumerate(sorted(folders)):
            replaces = operation != _ADDS and i == 0
            self._entries.append(
                JournalEntry(
                    int(first_number) + i, label, f"{self.root}/{subfolder}", replaces
                )
            )
            self._by_label.setdefault(label, self._entries[-1])
        self._markers += 1
        if self._markers % MARKERS_PER_PAGE == 0:
            self._page = Folder(self._spark, f"{self.root}/_journal-{self._markers}")
