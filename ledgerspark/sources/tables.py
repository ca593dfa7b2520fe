"""Run-folder table store: safe full-refresh writes and snapshot reads.

Without a transactional table format, an in-place Parquet overwrite that fails
half way leaves a table empty or mixed.  Each write therefore goes to a new
folder ``<root>/<table>/run=<run_id>/``; Spark's committer writes the
``_SUCCESS`` marker only after every task has committed.  Readers take the
newest run folder that has the marker, so a failed or running write is never
seen and the previous version stays readable.  Run ids sort by time.

One writer per table is assumed.  Paths go through Hadoop's FileSystem API,
so the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import datetime as _dt
import json
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"
RUN_PREFIX = "run="
SCHEMAS = "_schemas"


def new_run_id() -> str:
    """A time-ordered unique run id, e.g. ``20270110T061500123456Z-1a2b3c4d``."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and streaming checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session with neither set gets a fresh temporary folder,
    which is then registered as its checkpoint folder; on a cluster the
    setting is required, because a machine-local folder is not shared.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        path = tempfile.mkdtemp(prefix="ledgerspark-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd"))
        return path
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the work folder for one job run."""
    return f"{work_dir(spark)}/{purpose}/{new_run_id()}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the jobs that run inside the block; the ones before come back afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class TableStore:
    """Tables as run folders under one root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def runs(self, name: str) -> list[str]:
        """Committed run ids of a table, oldest first."""
        p, fs = self._fs(self.table_path(name))
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            leaf = status.getPath().getName()
            if status.isDirectory() and leaf.startswith(RUN_PREFIX):
                if fs.exists(self._Path(status.getPath(), SUCCESS_MARKER)):
                    out.append(leaf[len(RUN_PREFIX):])
        return sorted(out)

    def latest_run(self, name: str) -> str | None:
        runs = self.runs(name)
        return runs[-1] if runs else None

    def write(self, df: DataFrame, name: str, run_id: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new run of table ``name``; returns the run folder.

        Its schema is kept beside the runs, because a partitioned run without rows has no file to tell it.
        """
        path = f"{self.table_path(name)}/{RUN_PREFIX}{run_id}"
        self.write_marker(f"{name}/{SCHEMAS}", run_id, df.schema.json())
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def read(self, name: str, run_id: str | None = None) -> DataFrame:
        """Read a committed run (the newest when ``run_id`` is None)."""
        run = run_id or self.latest_run(name)
        if run is None:
            raise FileNotFoundError(f"table {name!r} has no committed run under {self.root}")
        if run not in self.runs(name):
            raise FileNotFoundError(f"run {run!r} of table {name!r} is not committed")
        path = f"{self.table_path(name)}/{RUN_PREFIX}{run}"
        schema = self._schema(name, run)
        if schema is None:
            return self.spark.read.parquet(path)
        stored = self.spark.read.schema(schema).parquet(path)
        return stored if stored.columns == schema.names else stored.select(*[stored[c] for c in schema.names])

    def _schema(self, name: str, run_id: str) -> StructType | None:
        p, fs = self._fs(f"{self.table_path(name)}/{SCHEMAS}/{run_id}")
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return StructType.fromJson(json.loads(text))

    def exists(self, name: str) -> bool:
        return self.latest_run(name) is not None

    def write_marker(self, name: str, run_id: str, text: str = "") -> None:
        """Create a small marker file, e.g. to record an applied load."""
        p, fs = self._fs(f"{self.table_path(name)}/{run_id}")
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def markers(self, name: str) -> list[str]:
        p, fs = self._fs(self.table_path(name))
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make a model queryable by name from ``spark.sql`` in this session."""
    df.createOrReplaceTempView(name)
    return df
