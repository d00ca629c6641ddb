"""Moves files of any format to another folder or location, byte for byte.

Tasks read, send and check the files; the job's driver only lists their names. A file counts as
arrived when its size and checksum equal the original's, so damaged and missing files are sent
again and whole ones never are, not even by a later transfer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossload.operators.write import CopyError
from crossload.sources import files
from crossload.sources.checkpoints import checkpointed

BLOCK = 8 << 20
#: Sends one file: its present URI, the wanted one, and the number of the try, from 1.
Send = Callable[[str, str, int], None]


def open_place(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``uri``, and its path there."""
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    scheme, _, rest = uri.partition("://")
    bucket, _, path = rest.partition("/")
    system, root = fs.FileSystem.from_uri(f"{scheme}://{bucket}/")
    return system, f"{root.rstrip('/')}/{path}"


def send_file(source: str, target: str, attempt: int = 1) -> None:
    """Copy one file block by block, whatever its size."""
    (from_fs, from_path), (to_fs, to_path) = open_place(source), open_place(target)
    to_fs.create_dir(to_path.rpartition("/")[0], recursive=True)
    with from_fs.open_input_stream(from_path) as read, to_fs.open_output_stream(to_path) as write:
        while block := read.read(BLOCK):
            write.write(block)


def checksum(uri: str) -> tuple[int, str] | None:
    """Size and SHA-256 of a file, or None if there is none."""
    system, path = open_place(uri)
    if system.get_file_info(path).type != fs.FileType.File:
        return None
    digest, size = hashlib.sha256(), 0
    with system.open_input_stream(path) as read:
        while block := read.read(BLOCK):
            digest.update(block)
            size += len(block)
    return size, digest.hexdigest()


def _dealt(names: DataFrame) -> DataFrame:
    """Few files a task, so that a lost executor costs little."""
    return names.repartition(names.sparkSession.sparkContext.defaultParallelism * 4, "file_name")


def file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name`` (below ``folder``), ``n_bytes`` and ``sha256`` of every file, read where it lies."""
    root = folder.rstrip("/")
    names = [(f,) for f in files.list_names(spark, root)]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = [checksum(f"{root}/{name}") for name in batch["file_name"]]
            if None in sums:
                raise FileNotFoundError(f"{batch['file_name'][sums.index(None)]} went from {root}")
            yield batch.assign(n_bytes=[s[0] for s in sums], sha256=[s[1] for s in sums])

    return _dealt(spark.createDataFrame(names, "file_name string")).mapInPandas(
        read, "file_name string, n_bytes bigint, sha256 string"
    )


def send_files(
    spark: SparkSession, from_folder: str, to_folder: str, manifest: str, *, most_tries: int = 3, send: Send = send_file
) -> DataFrame:
    """Copy all files below ``from_folder`` to the same names below ``to_folder``.

    First the originals' names, sizes and checksums are written to the new folder ``manifest`` as
    Parquet. Files that are missing in ``to_folder`` or differ are then sent, and read again on
    arrival, up to ``most_tries`` times. The originals stay, and so do other files in ``to_folder``.

    Returns the manifest with ``n_tries``, how often this call sent each file; 0 if it was there.
    """
    file_checksums(spark, from_folder).write.parquet(manifest)
    originals = spark.read.parquet(manifest)
    old, new = from_folder.rstrip("/"), to_folder.rstrip("/")

    def try_all(attempt: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                tries, arrived = [], []
                for name, *wanted in batch[["file_name", "n_bytes", "sha256"]].itertuples(index=False):
                    whole = checksum(f"{new}/{name}") == tuple(wanted)
                    tries.append(attempt - 1 if whole else attempt)
                    if not whole:
                        send(f"{old}/{name}", f"{new}/{name}", attempt)
                        whole = checksum(f"{new}/{name}") == tuple(wanted)
                    arrived.append(whole)
                yield batch.assign(n_tries=tries, arrived=arrived)

        return run

    shape = "file_name string, n_bytes bigint, sha256 string, n_tries int, arrived boolean"
    waiting, done = originals, None
    for attempt in range(1, most_tries + 1):
        tried = checkpointed(_dealt(waiting).mapInPandas(try_all(attempt), shape))
        whole = tried.filter("arrived").drop("arrived")
        done = whole if done is None else done.unionByName(whole)
        waiting = tried.filter("NOT arrived").select(*originals.columns)
        if waiting.isEmpty():
            return done
    names = [r.file_name for r in waiting.select("file_name").limit(5).collect()]
    raise CopyError(f"{waiting.count()} files did not arrive whole in {most_tries} tries, such as {', '.join(names)}")
