"""Avro container files as DataFrames.

Spark's Avro support is addressed by its file-format class, which needs no
extra package or session setting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from recordflow.schemas import RecordSchema

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def read_avro(spark: SparkSession, paths: str | Sequence[str], schema: RecordSchema | None = None) -> DataFrame:
    """Read Avro files or folders.

    With ``schema`` the records are resolved against that reader schema (fields
    by name, in the reader's order, with Avro's promotion rules); without it
    each file's own header schema is used. A list of paths is a union of all of
    them, repeated paths included.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.format(AVRO)
    if schema is not None:
        reader = reader.option("avroSchema", schema.json)
    frames = [reader.load(p) for p in path_list]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
