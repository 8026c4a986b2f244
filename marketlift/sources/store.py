"""Where built tables live, and how they are published.

A table is written as Parquet into a fresh version folder under
``<root>/<table>/``. Spark's output committer writes the ``_SUCCESS`` marker only
when the whole job has committed, so a version without the marker is a partial
write that readers skip. The newest complete version is the current table, which
means a reader never sees a half-written table and a new version replaces the
previous one in full. Version names sort by creation time and carry a signature
of the inputs they were built from, so a restarted build can tell which tables
are already complete and still current.

Nothing here deletes files: superseded versions stay until an operator removes them.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (spark.checkpoint.dir).

    On a cluster the setting must be present. A local session without it (a
    laptop run or a test) gets a fresh scratch folder, which is then set on the
    session so checkpoints and built tables of that session share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="marketlift-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; marketlift needs a shared folder for built tables"
        )
    return root.rstrip("/")


def use_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint()`` at the shared checkpoint folder and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


class _FileSystem:
    """Thin access to the Hadoop file system the session is configured with."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def list_dirs(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def write_text(self, path: str, text: str) -> None:
        fs, p = self._path(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        fs, p = self._path(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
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

    def file_signature(self, path: str) -> str:
        """Length and modification time of a file or of every file below a folder."""
        fs, p = self._path(path)
        if not fs.exists(p):
            return "absent"
        it = fs.listFiles(p, True)
        parts = []
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}")
        return "|".join(sorted(parts))


def new_version(signature: str = "x") -> str:
    return f"v{time.time_ns():020d}-{signature[:16]}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = _FileSystem(spark)

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def complete_versions(self, name: str) -> list[str]:
        base = self.table_dir(name)
        return [v for v in self.fs.list_dirs(base) if self.fs.exists(f"{base}/{v}/_SUCCESS")]

    def current_version(self, name: str, signature: str | None = None) -> str | None:
        versions = self.complete_versions(name)
        if signature is not None:
            versions = [v for v in versions if v.split("-")[1] == signature[:16]]
        return versions[-1] if versions else None

    def write(self, name: str, df: DataFrame, signature: str = "x") -> DataFrame:
        """Write a new version of the table and return it read back from storage."""
        path = f"{self.table_dir(name)}/{new_version(signature)}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def up_to_date(self, name: str) -> DataFrame | None:
        """The stored table if it is known to match its inputs, which a plain store never knows."""
        return None

    def read(self, name: str, signature: str | None = None) -> DataFrame | None:
        version = self.current_version(name, signature)
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.table_dir(name)}/{version}")


class Workspace(TableStore):
    """A store in a fresh folder of the session's checkpoint directory, one per job run."""

    def __init__(self, spark: SparkSession, purpose: str = "run"):
        root = f"{checkpoint_root(spark)}/marketlift/{purpose}-{uuid.uuid4().hex[:12]}"
        super().__init__(spark, root)
