"""Persistent high-water mark for tracking job progress across runs."""

from potsync.paths import StoragePath


class HighWaterMark:
    """A monotonically increasing integer, stored as the name of a marker file."""

    def __init__(self, folder: StoragePath):
        self._folder = folder
        self._own: StoragePath | None = None

    def read(self) -> int | None:
        return max(map(int, self._folder.names()), default=None)

    def advance(self, value: int) -> None:
        """Advance to ``value`` if it is greater. Only this instance's old marker is deleted."""
        if (current := self.read()) is None or value > current:
            previous_marker, self._own = self._own, self._folder / str(value)
            self._own.touch()
            if previous_marker:
                previous_marker.remove()
