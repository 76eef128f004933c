"""A one-row-per-user profile table that stays current while profile files land.

The stored table is a log of parts: every batch adds a small part with its own
winning rows, and from time to time all parts are merged into a new base. So a
batch writes no more than it brought, and readers merge few parts. A part is
named by its batch and written in overwrite mode, so a batch that is replayed
after a failure changes nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordflow.plans.enrich import parse_profiles
from recordflow.plans.users import latest_profiles
from recordflow.streaming.logs import _start, line_stream

# Batches between two bases.
MERGE_EVERY = 16

SNAPSHOT_SCHEMA = (
    "userName string, gender string, gender_code int, provience string, file_mtime timestamp, path string, offset long"
)


def _stored_parts(spark: SparkSession, table: str, before: int | None = None) -> list[str]:
    """Folders of the newest finished base and of all finished parts after it, from batches before ``before``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found: dict[str, list[int]] = {"base": [], "part": []}
    for status in fs.listStatus(path):
        named = re.fullmatch(r"(base|part)-(\d+)", status.getPath().getName())
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if named and (before is None or int(named[2]) < before) and fs.exists(done):
            found[named[1]].append(int(named[2]))
    base = max(found["base"], default=-1)
    return [f"{table}/base-{base}"] * (base >= 0) + [f"{table}/part-{i}" for i in sorted(found["part"]) if i > base]


def _merged(spark: SparkSession, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return latest_profiles(spark.read.schema(SNAPSHOT_SCHEMA).parquet(*folders))


def upsert_batch(profile_lines: DataFrame, table: str, batch_id: int) -> None:
    """Add the newest valid row of each user in a batch of lines to the stored table."""
    spark = profile_lines.sparkSession
    newest = latest_profiles(parse_profiles(profile_lines, "drop"))
    newest.write.mode("overwrite").parquet(f"{table}/part-{batch_id}")
    if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
        # A replayed batch writes its base again, so it must not read it.
        parts = _stored_parts(spark, table, before=batch_id)
        _merged(spark, [*parts, f"{table}/part-{batch_id}"]).write.mode("overwrite").parquet(f"{table}/base-{batch_id}")


def start_profile_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the profile table under ``table`` current from the files landing in ``landing``.

    Per user, the valid row from the file with the latest time wins, then the
    greatest path, then the greatest offset, in whatever order files arrive.
    """
    lines = line_stream(spark, landing, max_files_per_trigger)
    return _start(lines.writeStream.foreachBatch(lambda batch, i: upsert_batch(batch, table, i)), checkpoint, available_now, None)


def read_profile_table(spark: SparkSession, table: str) -> DataFrame:
    """The current profile of every user: (userName, gender, gender_code, provience, file_mtime)."""
    return _merged(spark, _stored_parts(spark, table)).select("userName", "gender", "gender_code", "provience", "file_mtime")
