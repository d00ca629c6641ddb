"""File-system housekeeping through the cluster's Hadoop file system.

Paths are URIs the cluster can reach (object stores, HDFS or local folders).
These helpers only test for and remove folders that a job of this library
made itself in the same run (staging and export folders); they never remove
a path that came from the catalog or the data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def remove_path(spark: SparkSession, path: str) -> None:
    """Recursively remove a folder this library created in the same run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def move_file(spark: SparkSession, path: str, folder: str) -> None:
    """Move one file into ``folder``; does nothing if it is there already."""
    fs, source = _fs_path(spark, path)
    _, place = _fs_path(spark, folder)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(place, source.getName())
    if fs.exists(target):
        return
    fs.mkdirs(place)
    if not fs.rename(source, target):
        raise OSError(f"could not move {path} to {folder}")


def rename_folder(spark: SparkSession, path: str, new: str) -> None:
    """Give a folder another name, which must be free."""
    fs, source = _fs_path(spark, path)
    _, target = _fs_path(spark, new)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not rename {path} to {new}")


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files directly or deeply under ``path`` (hidden files skipped)."""
    fs, p = _fs_path(spark, path)
    out = []
    if not fs.exists(p):
        return out
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().toString()
        base = name.rsplit("/", 1)[-1]
        if not base.startswith(("_", ".")):
            out.append(name)
    return out


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of all files below ``folder``, hidden ones too, relative to it."""
    fs, p = _fs_path(spark, folder)
    root = fs.makeQualified(p).toUri().getPath().rstrip("/") + "/"
    found, it = [], fs.listFiles(p, True)
    while it.hasNext():
        found.append(it.next().getPath().toUri().getPath().removeprefix(root))
    return sorted(found)


def normalise_uri(uri: str) -> str:
    """One spelling per folder: ``file:///x``, ``file:/x`` and ``/x`` agree; no trailing slash."""
    u = uri.strip()
    if u.startswith("file:///"):
        u = "file:/" + u[len("file:///"):]
    elif u.startswith("/"):
        u = "file:" + u
    return u.rstrip("/")
