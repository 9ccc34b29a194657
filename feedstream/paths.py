"""Small file-system helpers that go through Hadoop's FileSystem, so they work on any
store the cluster can reach (local disk, HDFS, object stores), and the session's
shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty when it does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small marker file, or None when it is absent."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small marker file; fails if one is already there."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself, with all it holds."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the session's shared checkpoint folder.

    The folder is read from the session (`spark.checkpoint.dir`), so on a cluster every
    executor sees it. Only a local session without that setting gets a temporary folder
    of its own; a cluster session without it is refused.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedstream-"))
        base = sc.getCheckpointDir()
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def _written_by_spark(spark: SparkSession, folder: str) -> bool:
    for name in list_names(spark, folder):
        if name in ("_SUCCESS", "._SUCCESS.crc", "_temporary") or name.startswith(("part-", ".part-")):
            continue
        if "=" in name and not name.startswith(("_", ".")):  # a partition folder
            if _written_by_spark(spark, f"{folder.rstrip('/')}/{name}"):
                continue
        return False
    return True


def check_replaceable(spark: SparkSession, folder: str) -> None:
    """Refuse to replace a folder unless it is absent, empty, or earlier Spark output.

    Writers that replace their output folder call this first, so they never remove
    files that a Spark writer did not put there.
    """
    if is_file(spark, folder):
        raise ValueError(f"{folder} is a file, not an output folder")
    if exists(spark, folder) and not _written_by_spark(spark, folder):
        raise ValueError(f"refusing to replace {folder}: it holds files other than earlier output")
