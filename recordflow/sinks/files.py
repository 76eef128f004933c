"""Ordinary files written by the executors, one per row."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.paths import safe_relative_path
from recordflow.sinks.guard import guard_write, qualify


def open_file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    """File system and inner path of a qualified folder, as seen from any machine."""
    if folder.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + folder[len("file:") :].lstrip("/")
    return pafs.FileSystem.from_uri(folder)


def write_files(files: DataFrame, out: str, name_col: str, bytes_col: str, input_paths: Sequence[str] = ()) -> DataFrame:
    """Write each row's bytes as one ordinary file below ``out/files`` and return an index of them.

    The index, (``name_col``, restored_path relative to ``out``), is a Parquet
    table in ``out`` itself; writing it replaces all earlier output there.
    Names must be distinct. Paths follow from the names, see
    :func:`safe_relative_path`. Each file is written under a passing name
    first, so a task that is repeated leaves neither halves nor doubles.
    """
    guard_write(files, out, input_paths)
    spark = files.sparkSession
    root = qualify(spark, out)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_file_system(root)
        for batch in batches:
            paths = []
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                path = f"files/{safe_relative_path(name)}"
                folder = f"{base}/{path}".rsplit("/", 1)[0]
                system.create_dir(folder, recursive=True)
                passing = f"{folder}/_{uuid.uuid4().hex}"
                with system.open_output_stream(passing) as stream:
                    stream.write(data.as_buffer())
                system.move(passing, f"{base}/{path}")
                paths.append(path)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], ["name", "restored_path"])

    written = files.select(F.col(name_col).alias("name"), F.col(bytes_col)).mapInArrow(write, "name string, restored_path string")
    written.withColumnRenamed("name", name_col).write.mode("overwrite").parquet(out)
    return spark.read.schema(f"`{name_col}` string, restored_path string").parquet(f"{out}/*.parquet")


def describe_files(index: DataFrame, out: str, path_col: str = "restored_path") -> DataFrame:
    """Add md5 and bytes of the files that an index of ``out`` lists, read back by the executors."""
    root = qualify(index.sparkSession, out)
    schema = f"{', '.join(f'`{field.name}` {field.dataType.simpleString()}' for field in index.schema)}, md5 string, bytes long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_file_system(root)
        for batch in batches:
            sums, sizes = [], []
            for path in batch.column(path_col).to_pylist():
                digest, size = hashlib.md5(), 0
                with system.open_input_stream(f"{base}/{path}") as stream:
                    while piece := stream.read(1 << 20):
                        digest.update(piece)
                        size += len(piece)
                sums.append(digest.hexdigest())
                sizes.append(size)
            added = [pa.array(sums, pa.string()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "md5", "bytes"])

    return index.mapInArrow(read, schema)
