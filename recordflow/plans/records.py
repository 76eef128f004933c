"""Jobs on the records of stored archives: restore files, unify their charset, find their keywords."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.text import checksum, decode_text, detect_charset
from recordflow.operators.graph import materialize
from recordflow.operators.join import join_counted, tasks_for
from recordflow.operators.tokens import tokens_of_bytes
from recordflow.plans.archives import pack, stored_records
from recordflow.session import checkpoint_root, run_dir
from recordflow.sinks.files import describe_files, write_files
from recordflow.sources.tables import PACKED_FILES, table_path

KEYWORDS = 10
# Text whose words one task counts.
TASK_BYTES = 8 << 20


def restore_archive_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the latest version of every archived file back as an ordinary file below ``out``.

    The latest version is the record with the greatest archive, then the
    greatest record number. Returns (fileName, restored_path, md5, bytes), the
    last two taken from the restored files.
    """
    out = out or f"{run_dir(spark, 'restore_archive_files')}/restored"
    latest = F.max_by("context", F.struct("archive", "record_no")).alias("context")
    files = stored_records(spark, data_dir).groupBy(F.col("file_name").alias("fileName")).agg(latest)
    index = write_files(files, out, "fileName", "context", [table_path(data_dir, PACKED_FILES)])
    return describe_files(index, out)


def to_utf8(records: DataFrame, bytes_col: str = "context") -> DataFrame:
    """Turn GBK text into UTF-8 and add the detected ``charset``; other bytes stay as they are."""
    known = records.withColumn("charset", detect_charset(bytes_col))
    gbk = F.when(F.col("charset") == "GBK", F.col(bytes_col))
    return known.withColumn(bytes_col, F.coalesce(decode_text(gbk, "gbk").cast("binary"), F.col(bytes_col)))


def archives_to_utf8(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Convert archives that mix UTF-8 and GBK files into new archives under ``out/archives``; the old ones stay.

    Returns per record its archive, number, name and charset, and MD5 and
    length of the converted bytes.
    """
    out = out or run_dir(spark, "archives_to_utf8")
    converted = to_utf8(stored_records(spark, data_dir))
    pack(converted, f"{out}/archives", name_col="file_name", input_paths=[table_path(data_dir, PACKED_FILES)])
    return converted.select(
        "archive", "record_no", F.col("file_name").alias("fileName"), "charset",
        checksum("context").alias("md5"), F.octet_length("context").cast("long").alias("bytes"),
    )


def keywords(records: DataFrame, keys: list[str], bytes_col: str = "context", count: int = KEYWORDS) -> DataFrame:
    """The words that tell a record from the others: (keys..., rank, word, score).

    A word's score is its number of places in the record times the logarithm
    of all records over the records that have it. Ties go to the word that
    comes first in byte order. ``keys`` identify a record.
    """
    checkpoint_root(records.sparkSession)
    total, size = records.agg(F.count(F.lit(1)), F.sum(F.octet_length(bytes_col))).first()
    # Well-packed tables are read in few pieces, each with more words than a task should hold.
    parts = math.ceil((size or 0) / TASK_BYTES)
    dealt = records.repartition(parts) if parts > records.rdd.getNumPartitions() else records
    words = dealt.select(*keys, F.explode(tokens_of_bytes(bytes_col)).alias("word")).where("word != ''")
    places = words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("places"))
    spread = materialize(places.groupBy("word").agg(F.count(F.lit(1)).alias("holders")))
    score = F.round(F.col("places") * F.log(F.lit(float(total)) / F.col("holders")), 6)
    scored = join_counted(places, spread, "word", "holders").select(*keys, "word", score.alias("score"))
    together = scored.repartition(tasks_for(records.sparkSession, spread.agg(F.sum("holders")).first()[0]), *keys)
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), "word")
    return together.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select(*keys, "rank", "word", "score")


def record_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most characteristic words of every stored record."""
    return keywords(stored_records(spark, data_dir), ["archive", "record_no"])
