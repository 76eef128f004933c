"""Whole files of a directory as rows of (path, bytes).

Spark's ``binaryFile`` source reads ordinary files in parallel but silently
leaves out zero-length files and names starting with ``_`` or ``.``. A packer
must keep those. So directories of the file system that all machines share by
local paths are listed and read on the executors, in Arrow batches.

Directories of other schemes are listed through the Hadoop file system first:
ordinary files go through ``binaryFile``, empty files become empty byte
strings, and hidden files are read on the executors. File contents never pass
through the Spark driver; only this listing does.
"""

from __future__ import annotations

import math
import os
import re
import stat
from collections import Counter
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.session import checkpoint_root

FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modification_time", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

_LISTING_SCHEMA = "path string, uri string, modification_ms long, length long"


def _display_path(uri: str) -> str:
    # Local files are named by their absolute path; other schemes stay as URIs.
    return uri[len("file:"):] if uri.startswith("file:") else uri


def _literal(path: str) -> str:
    # File sources expand glob patterns; escape them so a name is taken literally.
    out = path.replace("\\", "\\\\")
    for ch in "[]{}*?":
        out = out.replace(ch, "\\" + ch)
    return out


def _is_hidden(name: str) -> bool:
    return name.startswith("_") or name.startswith(".")


def list_directory(spark: SparkSession, directory: str) -> list[tuple[str, str, int, int, bool]]:
    """Entries of one directory (not recursive): (path, encoded uri, mtime ms, length, is_dir)."""
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(directory)
    fs = path.getFileSystem(hconf)
    entries = []
    for status in fs.listStatus(path):
        p = status.getPath()
        entries.append(
            (p.toString(), p.toUri().toString(), int(status.getModificationTime()), int(status.getLen()),
             bool(status.isDirectory()))
        )
    return entries


# Files and bytes that one task reads, about, and bytes that it holds at once
# (a larger file is held alone).
FILES_PER_TASK = 10_000
BYTES_PER_TASK = 128 << 20
HELD_BYTES = 32 << 20

_LISTED_SCHEMA = "path string, modification_time timestamp, length long"


def _local_path(directory: str) -> str:
    """The absolute path that a directory of the local file system is listed by."""
    return os.path.abspath(re.sub(r"^file:(//[^/]*)?", "", directory))


def _list_local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Path, modification time and size of the files in each directory; a file stands for itself."""
    for batch in batches:
        for directory in batch.column("directory").to_pylist():
            names = [""] if os.path.isfile(directory) else os.listdir(directory)
            for first in range(0, len(names), FILES_PER_TASK):
                rows = []
                for name in names[first : first + FILES_PER_TASK]:
                    path = os.path.join(directory, name) if name else directory
                    if name.startswith(".") and name.endswith(".crc"):
                        continue  # checksums that Hadoop keeps beside its files
                    try:
                        status = os.stat(path)
                    except FileNotFoundError:
                        continue  # gone meanwhile
                    if not stat.S_ISDIR(status.st_mode):
                        rows.append((path, status.st_mtime_ns // 1_000_000 * 1000, status.st_size))
                paths, times, sizes = zip(*rows, strict=True) if rows else ((), (), ())
                columns = [pa.array(paths, pa.string()), pa.array(times, pa.timestamp("us", tz="UTC")), pa.array(sizes, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["path", "modification_time", "length"])


def _read_local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the bytes of each listed file."""
    for batch in batches:
        contents, first, held = [], 0, 0
        for path in batch.column("path").to_pylist():
            with open(path, "rb") as file:
                contents.append(file.read())
            held += len(contents[-1])
            if held >= HELD_BYTES or first + len(contents) == batch.num_rows:
                part = batch.slice(first, len(contents))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(contents, pa.binary())], [*part.schema.names, "content"])
                contents, first, held = [], first + len(contents), 0


def _read_local_directories(spark: SparkSession, directories: list[str]) -> DataFrame:
    checkpoint_root(spark)
    found = spark.createDataFrame([(_local_path(d),) for d in directories], "directory string")
    listed = found.mapInArrow(_list_local, _LISTED_SCHEMA).checkpoint()
    files, size = listed.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(files / FILES_PER_TASK), math.ceil(size / BYTES_PER_TASK))
    return listed.repartition(max(1, min(files, tasks))).mapInArrow(_read_local, FILE_SCHEMA)


def _read_listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyarrow import fs as pafs

    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = []
        for uri in batch.column("uri").to_pylist():
            filesystem, inner = pafs.FileSystem.from_uri(uri)
            with filesystem.open_input_stream(inner) as stream:
                contents.append(stream.read())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([_display_path(p) for p in paths], pa.string()),
                pa.array(
                    [None if ms is None else ms * 1000 for ms in batch.column("modification_ms").to_pylist()],
                    pa.timestamp("us", tz="UTC"),
                ),
                batch.column("length"),
                pa.array(contents, pa.binary()),
            ],
            schema=pa.schema(
                [
                    ("path", pa.string()),
                    ("modification_time", pa.timestamp("us", tz="UTC")),
                    ("length", pa.int64()),
                    ("content", pa.binary()),
                ]
            ),
        )


# Directories listed at the same time on the Spark driver.
LISTING_THREADS = 16


def read_files(spark: SparkSession, directories: str | Sequence[str]) -> DataFrame:
    """One row per file of each directory: path, modification time, length, bytes.

    Directories are not searched recursively and subdirectories are skipped.
    Empty and hidden files are kept. A directory given twice is read twice.
    Local paths are reported without the ``file:`` scheme.

    The plan stays a few scans however many directories there are.
    """
    dirs = [directories] if isinstance(directories, str) else list(directories)
    sc = spark.sparkContext
    plain_is_local = sc._jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(sc._jsc.hadoopConfiguration()).getScheme() == "file"
    local = [d for d in dirs if d.startswith("file:") or (plain_is_local and not re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", d))]
    if not local:
        return _read_through_hadoop(spark, dirs)
    files = _read_local_directories(spark, local)
    others = [d for d in dirs if d not in set(local)]
    return files.unionByName(_read_through_hadoop(spark, others)) if others else files


def _read_through_hadoop(spark: SparkSession, dirs: list[str]) -> DataFrame:
    """Directories are listed concurrently; all ordinary files then form one
    ``binaryFile`` scan and all empty or hidden files one executor-side read.
    """
    repeats = Counter(dirs)
    unique = list(dict.fromkeys(dirs))
    with ThreadPoolExecutor(max_workers=LISTING_THREADS) as pool:
        listings = dict(zip(unique, pool.map(lambda d: list_directory(spark, d), unique)))
    frames: list[DataFrame] = []
    for rep in range(max(repeats.values(), default=0)):
        entries = [e for d in unique if repeats[d] > rep for e in listings[d] if not e[4]]
        is_ordinary = [length > 0 and not _is_hidden(path.rsplit("/", 1)[-1]) for path, _, _, length, _ in entries]
        ordinary = [_literal(path) for (path, _, _, _, _), keep in zip(entries, is_ordinary) if keep]
        others = [(path, uri, ms, length) for (path, uri, ms, length, _), keep in zip(entries, is_ordinary) if not keep]
        if ordinary:
            frames.append(
                spark.read.format("binaryFile")
                .load(ordinary)
                .select(
                    F.regexp_replace("path", "^file:", "").alias("path"),
                    F.col("modificationTime").alias("modification_time"),
                    F.col("length"),
                    F.col("content"),
                )
            )
        if others:
            listing = spark.createDataFrame(others, _LISTING_SCHEMA)
            frames.append(listing.mapInArrow(_read_listed, FILE_SCHEMA))
    if not frames:
        return spark.createDataFrame([], FILE_SCHEMA)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
