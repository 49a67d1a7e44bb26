"""A write-ahead journal for replacing a table's files without losing or duplicating rows after a crash.

New files are written to a hidden staging directory. A journal entry then records the renames that publish them and
retire the old files. Writing that entry is the commit point: whoever opens the table next replays any pending renames.

Replaced files are deleted only if the current run wrote them. All others are kept in the hidden ``_retired``
directory, which readers ignore. Cleaning it up is left to the table's owner.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from posixpath import dirname
from typing import NamedTuple
from uuid import uuid4

from paxlake.sources.filesystem import Folder

STAGED, RETIRED = "_staged", "_retired"

_PENDING, _DONE = "pending", "done"
# Included in file and directory names to identify those created by this run.
_RUN_ID = uuid4().hex


class JournalEntry(NamedTuple):
    """The state of a table after a commit."""

    version: int
    schema: dict | None
    receipts: dict[str, str]  # last committed batch ID of each idempotent writer
    months: list[str]  # partitions that the commit added files to


class Journal:
    """The commit log of a table directory. Supports only one writer at a time."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._own_entry: str | None = None

    def latest(self) -> JournalEntry:
        """Return the latest entry, first completing its commit if it was interrupted."""
        if not (entry_names := self._folder.glob("_journal-*")):
            return JournalEntry(-1, None, {}, [])
        fields = json.loads(self._folder.read_text(entry_names[-1]))
        renames = fields.pop("renames")
        if entry_names[-1].endswith(_PENDING):
            self._carry_out(
                fields["version"],
                {src: dst for src, dst in renames.items() if self._folder.exists(src)},
            )
        return JournalEntry(**fields)

    def finish_stopped_change(self) -> None:
        if self._folder.glob(f"_journal-*.{_PENDING}"):
            self.latest()

    @contextmanager
    def staging(self, label: str = "rows") -> Iterator[str]:
        """Yield the name of a new hidden staging directory, which is deleted if the write fails."""
        staging_dir = f"{STAGED}-{label}-{_RUN_ID}-{uuid4().hex[:8]}"
        try:
            yield staging_dir
        except Exception:
            self._folder.remove_own(staging_dir)
            raise

    def find_staged(self, label: str) -> str | None:
        """Return a fully written staging directory with this label from this or an earlier run, if any."""
        return next(
            map(dirname, self._folder.glob(f"{STAGED}-{label}-*/_SUCCESS")), None
        )

    def commit(
        self,
        entry: JournalEntry,
        staging_dir: str,
        added: Mapping[str, str],
        replaced: Sequence[str],
    ) -> None:
        """Commit ``entry``. ``added`` maps each file in ``staging_dir`` to the prefix of its final path."""
        previous_entries = self._folder.glob("_journal-*")
        if previous_entries and previous_entries[-1] != _entry_name(
            entry.version - 1, _DONE
        ):
            raise RuntimeError(
                f"another writer has changed {self._folder.qualified_uri} meanwhile"
            )
        publish_renames = {
            src: f"{prefix}-{_RUN_ID}.parquet" for src, prefix in added.items()
        }
        retire_renames = {
            src: f"{RETIRED}/{entry.version}-{src.replace('/', '-')}.retired"
            for src in replaced
        }
        record = entry._asdict() | {"renames": publish_renames | retire_renames}
        self._folder.write_text(
            _entry_name(entry.version, _PENDING), json.dumps(record)
        )
        self._carry_out(entry.version, record["renames"])

        for name in (staging_dir, *retire_renames.values()):
            if _RUN_ID in name:
                self._folder.remove_own(name)
        # Only the latest entry is ever read, so older ones can be deleted or archived.
        for name in previous_entries:
            if name == self._own_entry:
                self._folder.remove_own(name)
            else:
                self._folder.create("_history")
                self._folder.rename(name, f"_history/{name}")
        self._own_entry = _entry_name(entry.version, _DONE)

    def _carry_out(self, version: int, renames: Mapping[str, str]) -> None:
        self._folder.rename_all(renames)
        self._folder.rename(_entry_name(version, _PENDING), _entry_name(version, _DONE))


def _entry_name(version: int, status: str) -> str:
    return f"_journal-{version:010d}.{status}"
