"""Session helpers: shared work folders, table loading and shipping the package.

Jobs that write files (exports, model tables, streaming sinks) put them under the
folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[int] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When it
    is unset on a local master a new folder is made and registered; on a cluster
    an unset value is an error, since a machine-local folder would not be seen by
    the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="tessera-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def _hadoop_mkdirs(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(jpath)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _hadoop_mkdirs(spark, path)
    return path


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new work folder and read back, for inputs that several jobs read."""
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Data files directly under ``path``, sorted by name (hidden files skipped)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        p = status.getPath()
        n = p.getName()
        if status.isFile() and not n.startswith(("_", ".")):
            out.append(p.toString())
    return sorted(out)


def hadoop_path(spark: SparkSession, path: str):
    """The cluster's file system that holds ``path``, and the path in its terms."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see whole or not at all.

    It is written beside its place and then moved there; a file that is there already stays.
    """
    fs, place = hadoop_path(spark, path)
    _, draft = hadoop_path(spark, f"{place.getParent().toString()}/.{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(place) or not fs.rename(draft, place):
        fs.delete(draft, False)
        raise FileExistsError(path)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of files and folders directly under ``path``, sorted; none if it is missing."""
    fs, place = hadoop_path(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(place)) if fs.exists(place) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The content of one small text file."""
    return "\n".join(r[0] for r in spark.read.text(path, wholetext=True).collect())


def arrow_file_system(path: str):
    """The Arrow file system of ``path`` and the path within it, for code that runs on executors."""
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from a folder of ``<name>.parquet`` files."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per context.

    Python functions that run on executors refer to this package's modules by
    name, so the workers need the code.  A zip of the package is added with
    ``addPyFile``.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tessera-pyfiles-")
    zpath = os.path.join(out_dir, "tessera.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        base = os.path.dirname(pkg_dir)
        for folder, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(zpath)
    # One BLAS thread per Python worker: tasks already run in parallel.
    for var in ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS"):
        sc.environment.setdefault(var, "1")
    _SHIPPED.add(key)


def stream_table(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 64 << 20) -> DataFrame:
    """``<name>.parquet`` under ``data_dir`` as a stream of arriving files.

    A batch takes waiting files up to ``batch_bytes``, and at least one.  Each batch has a
    constant cost for every partition of the state, so batches must not grow in number with the files.

    A folder is streamed as it is; a single file is streamed from its folder
    with a name filter, since a stream source watches folders.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
