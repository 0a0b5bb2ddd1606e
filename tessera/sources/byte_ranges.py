"""Files cut into byte ranges, so that many tasks can read one file."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tessera.session import arrow_file_system

#: Bytes fetched at once.
WINDOW = 1 << 20


def byte_ranges(spark: SparkSession, paths: str | list[str], size: int, glob: str = "*") -> list[dict]:
    """path, start, stop and file size of every range of ``size`` bytes, in path order; an empty file has one.

    Only file names and lengths are read.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(paths).select("path", "length")
    return [{"path": path, "start": start, "stop": min(start + size, length), "size": length}
            for path, length in sorted(map(tuple, files.collect())) for start in range(0, max(length, 1), size)]


class RangeReader:
    """A file whose bytes are fetched a window at a time, for mostly forward reading."""

    def __init__(self, path: str, window: int | None = None):
        system, name = arrow_file_system(path)
        self._file, self._window = system.open_input_file(name), window or WINDOW
        self.size = self._file.size()
        self._at, self._held = 0, b""

    def read(self, offset: int, n: int) -> bytes:
        if offset < self._at or offset + n > self._at + len(self._held):
            self._at, self._held = offset, self._file.read_at(max(n, self._window), offset)
        return self._held[offset - self._at : offset - self._at + n]

    def __enter__(self) -> RangeReader:
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()
