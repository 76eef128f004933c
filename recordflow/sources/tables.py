"""Parquet tables of a data folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs the jobs read from a data folder.
ACTION_LINES = "action_lines"
PROFILE_LINES = "profile_lines"
SMALL_FILES = "small_files"
PACKED_FILES = "packed_files"
ARCHIVE_MANIFEST = "archive_manifest"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def input_bytes(df: DataFrame) -> int | None:
    """Total size of the files ``df`` scans, from file-system metadata; None if unknown."""
    files = df.inputFiles()
    if not files:
        return None
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    by_folder: dict[str, set[str]] = {}
    for f in files:
        path = jvm.org.apache.hadoop.fs.Path(f)
        by_folder.setdefault(path.getParent().toString(), set()).add(path.toUri().getPath())
    total = 0
    for folder, wanted in by_folder.items():
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(hconf)
        for status in fs.listStatus(path):
            if status.getPath().toUri().getPath() in wanted:
                total += int(status.getLen())
    return total or None


# Largest input (by stored bytes) that is spread over all task slots.
SPREAD_MAX_BYTES = 1 << 30


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all task slots when a scan yields fewer partitions than that.

    A table stored as one large row group is read by a single task, which
    would then parse or hash every row alone. Large inputs already split into
    many partitions and are left as they are, without a shuffle. The spread
    is round-robin: it names no column, so later projections still prune the
    scan, and Spark sorts each partition first, so a retried task sends the
    same rows to the same places.

    Only inputs of at most ``SPREAD_MAX_BYTES`` stored bytes are spread: for
    them the shuffle is cheap, while a large input read as few splits (huge
    row groups) keeps its scan partitions rather than being shuffled whole.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    size = input_bytes(df)
    if size is None or size > SPREAD_MAX_BYTES:
        return df
    return df.repartition(slots)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` (``<data_dir>/<name>.parquet``), spread over task slots."""
    return spread(spark.read.parquet(table_path(data_dir, name)))
