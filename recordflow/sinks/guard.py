"""Refuse writes that would overwrite the data being read.

Overwriting a folder that a lazy DataFrame is reading deletes the input before
the job has read it. Every sink compares fully qualified paths first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


class OverlappingPathError(ValueError):
    """The output path equals, contains or lies inside an input path."""


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme, authority, absolute path)."""
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(hconf).makeQualified(p).toString().rstrip("/")


def _inside(child: str, parent: str) -> bool:
    return child.startswith(parent + "/")


def check_output_path(spark: SparkSession, out: str, input_paths: Iterable[str] = (), input_files: Iterable[str] = ()) -> None:
    """Raise if writing ``out`` could destroy or mix with an input.

    ``input_paths`` are the folders or files a job was given: ``out`` may not
    equal one, contain one or lie inside one. ``input_files`` are the files a
    DataFrame scans: ``out`` may not equal one or its folder, nor contain one.
    """
    target = qualify(spark, out)
    for raw in input_paths:
        src = qualify(spark, raw)
        if target == src or _inside(src, target) or _inside(target, src):
            raise OverlappingPathError(f"output {out} overlaps input {raw}")
    for raw in input_files:
        src = qualify(spark, raw)
        folder = src.rsplit("/", 1)[0]
        if target in (src, folder) or _inside(src, target):
            raise OverlappingPathError(f"output {out} overlaps input file {raw}")


def guard_write(df: DataFrame, out: str, input_paths: Iterable[str] = ()) -> None:
    """Check ``out`` against the job's inputs and the files ``df`` reads."""
    check_output_path(df.sparkSession, out, input_paths, df.inputFiles())
