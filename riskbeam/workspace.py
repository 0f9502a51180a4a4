"""Where jobs write their tables, models and stream checkpoints.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach.  Only a local-mode session without that setting gets
a fresh temporary folder of its own, as in tests.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder of this session, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="riskbeam-")
    sc.setCheckpointDir(folder)
    return folder


def _job_base(spark: SparkSession, job: str, source: str | None) -> str:
    key = hashlib.sha1((source or "").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/riskbeam/{job}/{key}"


def job_folder(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A new folder for one run of a job, keyed by the input it reads.

    Every run writes a new version next to the earlier ones instead of
    replacing them, so nothing written before is ever removed; versions sort
    by creation time.
    """
    return new_version(_job_base(spark, job, source))


def new_version(base: str) -> str:
    """A new folder below ``base``; its name sorts after those of earlier versions."""
    stamp = int(time.time() * 1000)
    return f"{base}/v-{stamp:013d}-{uuid.uuid4().hex[:8]}"


COMPLETE = "_COMPLETE"


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Mark a version as whole, once everything in it is written; readers pass over versions without the mark."""
    fs, mark = _file_system(spark, f"{folder}/{COMPLETE}")
    fs.create(mark).close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small file under a name that it gets only once it is whole; an existing file of that name stays."""
    fs, draft = _file_system(spark, f"{folder}/.{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.rename(draft, _file_system(spark, f"{folder}/{name}")[1]):
        raise FileExistsError(f"{folder}/{name} was published by another writer")


def newest_file(spark: SparkSession, folder: str) -> str | None:
    """Path of the file whose name sorts last in a folder, drafts aside; None if there is none."""
    fs, path = _file_system(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return max((f"{folder}/{n}" for n in names if not n.startswith(".")), default=None)


def table_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of a table's files, which changes whenever the table does."""
    fs, table = _file_system(spark, path)
    files = fs.listFiles(table, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().getName(), status.getLen(), status.getModificationTime()))
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()


def latest_version(spark: SparkSession, job: str, source: str | None = None,
                   marker: str = COMPLETE) -> str | None:
    """The newest complete version written by ``job`` for ``source``, or None."""
    return newest_version(spark, _job_base(spark, job, source), marker)


def newest_version(spark: SparkSession, base: str, marker: str = COMPLETE) -> str | None:
    """The newest complete version below ``base``, or None."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(base)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()), reverse=True)
    for name in names:
        if name.startswith("v-") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{base}/{name}/{marker}")):
            return f"{base}/{name}"
    return None


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used."""
    return f"{shared_root(spark)}/riskbeam/{job}/run-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that Spark writes to."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store a frame in the shared checkpoint folder, so a lost executor does not replay its lineage.

    It is kept as compressed columns: a fraction of the rows' size in memory, read
    column by column, and of a known size, so that small tables are joined without a shuffle.
    """
    return stored_in(df, fresh_folder(df.sparkSession, "stored"))


def stored_in(df: DataFrame, folder: str) -> DataFrame:
    """Write a frame to a new folder and read it back."""
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def passing_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder for tables that only the steps within need; it is removed at the end."""
    folder = fresh_folder(spark, job)
    try:
        yield folder
    finally:
        fs, made = _file_system(spark, folder)
        fs.delete(made, True)
