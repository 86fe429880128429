"""A log of the files that a stream has delivered, kept in the shared checkpoint folder.

Each entry names the files that were new when the source looked. A stream's offset is the number of an
entry, so it stays small however many files there are, and a replay finds the same files again. Every
``SNAPSHOT_EVERY``-th entry is followed by a snapshot of all files so far, so a restart reads few entries.
"""

from __future__ import annotations

import json

from pyarrow import fs

SNAPSHOT_EVERY = 100


class FileLog:
    """Files by path with their modification times, in numbered entries below ``folder``."""

    def __init__(self, folder: str):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.store.create_dir(self.folder, recursive=True)
        names = [f.base_name for f in self.store.get_file_info(fs.FileSelector(self.folder))]
        numbers = lambda kind: [int(name.partition(".")[0]) for name in names if name.endswith(f".{kind}")]
        self.last = max(numbers("entry"), default=0)
        snapshot = max(numbers("snapshot"), default=0)
        self.known: dict[str, int] = self._read(snapshot, "snapshot") if snapshot else {}
        for number in range(snapshot + 1, self.last + 1):
            self.known |= self.entry(number)

    def _path(self, number: int, kind: str) -> str:
        return f"{self.folder}/{number:020d}.{kind}"

    def _read(self, number: int, kind: str) -> dict[str, int]:
        with self.store.open_input_stream(self._path(number, kind)) as file:
            return json.loads(file.read())

    def _write(self, number: int, kind: str, files: dict[str, int]) -> None:
        # Moved into place when complete, so that no reader sees half of it.
        path = self._path(number, kind)
        with self.store.open_output_stream(f"{path}.part") as file:
            file.write(json.dumps(files).encode())
        self.store.move(f"{path}.part", path)

    def entry(self, number: int) -> dict[str, int]:
        return self._read(number, "entry")

    def add(self, files: dict[str, int]) -> int:
        """Log the files that are new among ``files``, if any; return the number of the last entry."""
        changed = sorted(path for path, time in files.items() if self.known.get(path, time) != time)
        if changed:
            raise ValueError(f"files must not change while they are read as a stream: {changed[0]}")
        new = {path: time for path, time in files.items() if path not in self.known}
        if new:
            self._write(self.last + 1, "entry", new)
            self.last += 1
            self.known |= new
            if self.last % SNAPSHOT_EVERY == 0:
                self._write(self.last, "snapshot", self.known)
        return self.last
