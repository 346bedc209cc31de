"""Session helpers: the shared work folder and file-system operations.

Jobs that persist intermediate tables (indexes, quarantine tables, stream
checkpoints, carried quota state) write under the folder the cluster names in
``spark.checkpoint.dir``.  File operations go through Hadoop's FileSystem API,
so the same code works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local temporary one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="kedai-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique location under the shared folder for this run."""
    return "/".join([checkpoint_root(spark), "kedai", *parts, uuid.uuid4().hex[:12]])


class FS:
    """Thin access to Hadoop's FileSystem for existence checks, renames and small files."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path_cls(path).getFileSystem(self._conf)

    def _p(self, path: str):
        return self._path_cls(path)

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._p(path)))

    def mkdirs(self, path: str) -> None:
        self.fs.mkdirs(self._p(path))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self.fs.rename(self._p(src), self._p(dst)))

    def delete(self, path: str, recursive: bool = True) -> bool:
        return bool(self.fs.delete(self._p(path), recursive))

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self._p(path))]

    def write_text(self, path: str, text: str) -> None:
        out = self.fs.create(self._p(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self._p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


def ensure_session_defaults(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: UTC days and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    return spark


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on local Python workers, once per SparkContext.

    Operators that run Python on executors (Arrow batch functions, grouped
    pandas functions) call this first.  In local mode it zips the package and
    adds it with ``addPyFile``, so workers find it whatever their working
    folder.  On a cluster the package is expected on the executors already
    (installed, or shipped with ``--py-files``), so nothing is written.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    import importlib.util
    import zipfile

    if importlib.util.find_spec("kedai") is None:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="kedai-pkg-")
    zip_path = os.path.join(out_dir, "kedai.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(zip_path)
    _SHIPPED.add(key)
