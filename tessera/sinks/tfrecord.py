"""A TFRecord writer as a Python data source (format ``tessera_tfrecord``).

Each task writes the ``payload`` column of its partition, framed with CRCs, to a
temporary file under ``<path>/_temporary/<job>``; the driver's ``commit`` moves
every task file to ``<path>/part-r-NNNNN-<job>`` and ``abort`` deletes the job's
files, so a failed write leaves nothing behind.  Only the driver makes that folder,
together with a marker that tells tasks the job is alive; a task that is still
running after ``abort`` finds it gone and takes its own file back.  The job's name keeps appended
files beside those already there.  Earlier files are never deleted: overwriting
is refused.  Files are written through ``pyarrow.fs``, so any file system Arrow
supports works.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from tessera.session import arrow_file_system
from tessera.sources.tfrecord import frame_many

FORMAT = "tessera_tfrecord"
ALIVE = "_alive"


@dataclass
class WrittenFile(WriterCommitMessage):
    temp: str | None
    final: str | None
    records: int


class TFRecordWriter(DataSourceArrowWriter):
    def __init__(self, path: str, job: str):
        self.path = path.rstrip("/")
        self.job = job

    def begin(self) -> TFRecordWriter:
        """Make the job's temporary folder and its marker."""
        fs, base = arrow_file_system(self.path)
        fs.create_dir(f"{base}/_temporary/{self.job}", recursive=True)
        fs.open_output_stream(f"{base}/_temporary/{self.job}/{ALIVE}").close()
        return self

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        fs, base = arrow_file_system(self.path)
        temp_dir = f"{base}/_temporary/{self.job}"
        temp = f"{temp_dir}/part-r-{pid:05d}.attempt-{attempt}"
        n = 0
        out = None
        done = False
        try:
            for rb in iterator:
                payloads = [p for p in rb.column("payload").to_pylist()]
                if not payloads:
                    continue
                if out is None:
                    if not self._alive(fs, temp_dir):
                        raise RuntimeError("the write was aborted")
                    out = fs.open_output_stream(temp)
                for start in range(0, len(payloads), 256):
                    out.write(frame_many(payloads[start : start + 256]))
                n += len(payloads)
            done = True
        finally:
            if out is not None:
                out.close()
                done = done and self._alive(fs, temp_dir)
                if not done and fs.get_file_info(temp).is_file:
                    fs.delete_file(temp)
        if out is None:
            return WrittenFile(None, None, 0)
        if not done:
            raise RuntimeError("the write was aborted")
        return WrittenFile(temp, f"{base}/part-r-{pid:05d}-{self.job}", n)

    @staticmethod
    def _alive(fs, temp_dir: str) -> bool:
        return fs.get_file_info(f"{temp_dir}/{ALIVE}").is_file

    def commit(self, messages: list[WrittenFile]) -> None:
        fs, base = arrow_file_system(self.path)
        for m in messages:
            if m is not None and m.temp:
                fs.move(m.temp, m.final)
        self._clear(fs, base)

    def abort(self, messages: list[WrittenFile]) -> None:
        fs, base = arrow_file_system(self.path)
        for m in messages:
            if m is not None and m.final and fs.get_file_info(m.final).type.name != "NotFound":
                fs.delete_file(m.final)
        self._clear(fs, base)

    def _clear(self, fs, base: str) -> None:
        """Delete the job's own temporary folder, with what failed tasks left in it."""
        folder = f"{base}/_temporary/{self.job}"
        if fs.get_file_info(folder).type.name != "NotFound":
            fs.delete_dir(folder)


class TFRecordDataSource(DataSource):
    """Write-only data source: ``df.write.format("tessera_tfrecord").save(path)``
    with a binary ``payload`` column."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "payload binary"

    def writer(self, schema, overwrite: bool) -> TFRecordWriter:
        if overwrite:
            raise ValueError("this format does not overwrite; append, or choose a new folder")
        return TFRecordWriter(self.options["path"], uuid.uuid4().hex).begin()


_REGISTERED: set[int] = set()


def register(spark) -> None:
    key = id(spark._jsparkSession)
    if key not in _REGISTERED:
        spark.dataSource.register(TFRecordDataSource)
        _REGISTERED.add(key)


def write_payloads(df, path: str) -> None:
    """Add the ``payload`` column of ``df`` as TFRecord files under ``path``.

    A path without a scheme belongs to the cluster's default file system.
    """
    spark = df.sparkSession
    register(spark)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    df.select("payload").write.format(FORMAT).mode("append").save(store.makeQualified(folder).toString())
