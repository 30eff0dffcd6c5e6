"""A table's commit log, with one small, sequentially numbered JSON file per completed write.

Each full batch of entries is also compacted into a bundle, so a stream with a long history restarts with few reads.
The individual files are the source of truth; a bundle missing after an interrupted write only slows down replay.
"""

import json
from collections import deque
from dataclasses import asdict, dataclass, field
from typing import Any, Literal

from rollbook.sources.filesystem import StoragePath

ENTRIES_PER_BUNDLE = 200


@dataclass(frozen=True)
class Change:
    """A commit: ``load`` is a full refresh, ``apply`` is incremental, and ``withdraw`` rolls back the latest change.

    Paths are relative to the table's root directory. ``partitions`` maps each replaced partition to its new
    directory, and each dropped partition to None.
    """

    action: Literal["load", "apply", "withdraw"]
    step: str | None = None
    file_format: str = ""
    definition: str = ""
    folder: str = ""
    bucket_by: tuple[int, str] | None = None
    partitions: dict[str, str | None] = field(default_factory=dict)
    figures: dict[str, Any] = field(default_factory=dict)


class Journal:
    """Track a table's active changes. Assumes a single writer; if two writes overlap, the later commit fails."""

    def __init__(self, folder: StoragePath):
        self.folder = folder
        self._entries_read = 0
        self._standing: list[Change] = []
        self._latest_entries: deque[str] = deque(maxlen=ENTRIES_PER_BUNDLE - 1)

    def changes(self) -> list[Change]:
        """Return the latest full load and the subsequent changes that were not rolled back, oldest first."""
        while entries := self._next_entries():
            for entry in entries:
                self._replay(entry)
        return self._standing

    def record(self, change: Change) -> None:
        """Commit a change. Raises ``FileExistsError`` if another writer committed since the journal was last read."""
        entry = json.dumps(asdict(change))
        self._next_file().create_text(entry)
        if (self._entries_read + 1) % ENTRIES_PER_BUNDLE == 0:
            self._current_bundle().create_text(
                "\n".join([*self._latest_entries, entry])
            )

    def _replay(self, entry: str) -> None:
        change = Change(**json.loads(entry))
        self._entries_read += 1
        self._latest_entries.append(entry)
        if change.action == "load":
            self._standing = [change]
        elif change.action == "withdraw":
            self._standing.pop()
        else:
            self._standing.append(change)

    def _next_entries(self) -> list[str]:
        if (
            self._entries_read % ENTRIES_PER_BUNDLE == 0
            and (bundle_path := self._current_bundle()).exists()
        ):
            return bundle_path.read_text().splitlines()
        return (
            [entry_path.read_text()]
            if (entry_path := self._next_file()).exists()
            else []
        )

    def _current_bundle(self) -> StoragePath:
        """Return the current bundle's path. The leading underscore stops Spark from reading its entries twice."""
        return (
            self.folder
            / f"_bundle-{self._entries_read // ENTRIES_PER_BUNDLE * ENTRIES_PER_BUNDLE:08d}.jsonl"
        )

    def _next_file(self) -> StoragePath:
        return self.folder / f"{self._entries_read:08d}.json"
