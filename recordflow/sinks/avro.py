"""Avro sink with a declared record schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from recordflow.operators.conform import conform
from recordflow.schemas import RecordSchema
from recordflow.sinks.guard import guard_write
from recordflow.sinks.layout import arrange
from recordflow.sources.avro import AVRO


def write_avro(
    df: DataFrame,
    path: str,
    schema: RecordSchema,
    *,
    compression: str = "uncompressed",
    sort_by: Sequence[str] | str | None = None,
    num_files: int | None = None,
    mode: str = "overwrite",
    input_paths: Sequence[str] = (),
    max_records_per_file: int | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` as Avro records of ``schema``.

    Rows are first conformed to the schema (names, order, types, no nulls), so
    the file header carries exactly the declared schema and a missing value
    fails the job instead of writing a nullable union. The default mode
    replaces earlier output; the path is checked against every input first.
    ``partition_by`` writes one sub-folder per value of those columns.
    """
    guard_write(df, path, input_paths)
    out = arrange(conform(df, schema, tuple(partition_by)), sort_by, num_files)
    writer = out.write.format(AVRO).mode(mode).option("avroSchema", schema.json).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.save(path)
