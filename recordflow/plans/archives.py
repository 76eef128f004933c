"""Archives of small files: packing, inspection, word counts and reports.

An archive is a set of Avro files of ``SmallFile`` records (``fileName`` and
``context``, the raw bytes). Packing many small files into a few large
archives keeps a file system's metadata and a scan's task count small.

The listed inbox arrives as a table of (path, modification_time, length,
content), one row per directory entry, where subdirectories have null
content. Stored archive records arrive as a table of (archive, record_no,
file_name, context).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.paths import base_name, parent_directory
from recordflow.functions.text import (
    checksum,
    decode_text,
    decode_utf8,
    first_bad_utf8_offset,
    is_valid_utf8,
    replacement_count,
    split_whitespace,
)
from recordflow.operators.aggregate import top_by_count
from recordflow.operators.expand import expand_counts
from recordflow.operators.graph import linked_groups
from recordflow.operators.join import join_small
from recordflow.operators.similarity import near_duplicate_pairs, similar_set_pairs, word_sets
from recordflow.operators.tokens import tokens_of_bytes, word_counts
from recordflow.schemas import SMALL_FILE, STORED_RECORD, WORD_COUNT, RecordSchema, load_schema
from recordflow.session import checkpoint_root, run_dir
from recordflow.sinks.avro import write_avro
from recordflow.sources.avro import read_avro
from recordflow.sources.files import read_files
from recordflow.sources.tables import ARCHIVE_MANIFEST, PACKED_FILES, SMALL_FILES, load_table, spread, table_path

# Target size of one archive file; a single file never exceeds about 2 GB.
DEFAULT_ARCHIVE_BYTES = 256 * 1024 * 1024
# Size of archives from which single files are fetched.
INDEXED_ARCHIVE_BYTES = 1024 * 1024
INT_MAX = 2_147_483_647
QUANTILE_ACCURACY = 10_000


# ---------------------------------------------------------------- inputs


def listed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed inbox files (subdirectory entries removed): path, length, content.

    Sizes are always taken from the bytes themselves, never from ``length``.
    """
    return load_table(spark, data_dir, SMALL_FILES).where(F.col("content").isNotNull())


def stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of earlier archives: archive, record_no, file_name, context."""
    return load_table(spark, data_dir, PACKED_FILES)


# ---------------------------------------------------------------- packing


def manifest(files: DataFrame, name_col: str = "fileName", bytes_col: str = "context") -> DataFrame:
    """(fileName, md5, bytes) of each row, computed from the raw bytes."""
    return files.select(
        F.col(name_col).alias("fileName"),
        checksum(bytes_col).alias("md5"),
        F.octet_length(bytes_col).cast("long").alias("bytes"),
    )


# Folder level of archives that one task had to split.
ARCHIVE_NO = "archive_no"


def archive_numbers(sizes: Iterator[pd.Series], target_bytes: int) -> Iterator[pd.Series]:
    """Number the records of a task so that those of one number hold at most ``target_bytes``, or are a single record."""
    number, held = 0, 0
    for batch in sizes:
        numbers = []
        for size in batch:
            if held and held + size > target_bytes:
                number, held = number + 1, 0
            held += size
            numbers.append(number)
        yield pd.Series(numbers, dtype="int32")


def pack(
    files: DataFrame,
    out: str,
    *,
    name_col: str = "fileName",
    bytes_col: str = "context",
    target_bytes: int = DEFAULT_ARCHIVE_BYTES,
    input_paths: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write every row as one ``SmallFile`` record into archives under ``out``.

    No archive holds more than ``target_bytes`` of content, unless it holds a
    single file, however well the stored input was compressed. Rows are not
    shuffled: partitions are written as they are read if they fit, small ones
    are merged, and a task that has more than one archive's worth starts a new
    archive whenever the next file no longer fits.
    """
    parts = files.groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length(bytes_col)).alias("bytes"))
    sizes = parts.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.coalesce(F.max("bytes"), F.lit(0)), F.count(F.lit(1))).first()
    total, largest, count = map(int, sizes)
    records = files.select(F.col(name_col).alias("fileName"), F.col(bytes_col).alias("context"))
    if total <= target_bytes:
        write_avro(records.coalesce(1), out, SMALL_FILE, input_paths=input_paths, mode=mode)
    elif largest <= target_bytes and count <= 1 + 3 * total // target_bytes:
        write_avro(records, out, SMALL_FILE, input_paths=input_paths, mode=mode)
    else:

        @F.pandas_udf("int")
        def number(sizes: Iterator[pd.Series]) -> Iterator[pd.Series]:
            return archive_numbers(sizes, target_bytes)

        merged = records.coalesce(total // target_bytes)
        numbered = merged.withColumn(ARCHIVE_NO, number.asNondeterministic()(F.octet_length("context")))
        write_avro(numbered, out, SMALL_FILE, input_paths=input_paths, mode=mode, partition_by=[ARCHIVE_NO])


def read_archives(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Records of archives, read with the schema stored in their headers.

    A few large archives can come back as fewer splits than there are task
    slots; they are then spread like a single-split table.
    """
    return spread(read_avro(spark, path).drop(ARCHIVE_NO))


def pack_indexed_archives(
    spark: SparkSession, data_dir: str, out: str | None = None, limit: int = INDEXED_ARCHIVE_BYTES
) -> DataFrame:
    """Pack every listed file into archives of at most ``limit`` bytes, with an index of where each file lies.

    The index, (fileName, archive, md5, bytes), is read back from the archives
    and written beside them under ``out/index``; ``archive`` is a path below
    ``out``. With it, one file can be fetched by reading one archive.
    """
    out = out or run_dir(spark, "pack_indexed_archives")
    pack(listed_files(spark, data_dir), f"{out}/archives", name_col="path", bytes_col="content",
         target_bytes=limit, input_paths=[table_path(data_dir, SMALL_FILES)])
    place = F.regexp_extract(F.col("_metadata.file_path"), r"/(archives/(?:[^/]*=[^/]*/)?[^/]*)$", 1)
    packed = read_avro(spark, f"{out}/archives").select("fileName", place.alias("archive"), "context")
    index = packed.select("fileName", "archive", checksum("context").alias("md5"), F.octet_length("context").cast("long").alias("bytes"))
    index.write.mode("overwrite").parquet(f"{out}/index")
    return spark.read.parquet(f"{out}/index")


def compact_small_files(spark: SparkSession, data_dir: str, out: str | None = None,
                        target_bytes: int = DEFAULT_ARCHIVE_BYTES) -> DataFrame:
    """Pack every listed file (hidden and empty ones included) and return the manifest.

    The manifest is computed from the listed bytes, so comparing it with the
    archives read back is a real check of the packing.
    """
    out = out or run_dir(spark, "compact_small_files")
    files = listed_files(spark, data_dir)
    pack(files, f"{out}/archives", name_col="path", bytes_col="content",
         target_bytes=target_bytes, input_paths=[table_path(data_dir, SMALL_FILES)])
    return manifest(files, "path", "content")


def compact_directories(spark: SparkSession, directories: str | Sequence[str], out: str,
                        target_bytes: int = DEFAULT_ARCHIVE_BYTES) -> DataFrame:
    """Pack every file of real directories (not recursive) and return the manifest.

    Hidden and empty files are packed, subdirectories skipped, and a
    directory given twice is packed twice. Names are the files' full paths.
    """
    dirs = [directories] if isinstance(directories, str) else list(directories)
    files = read_files(spark, dirs)
    pack(files, out, name_col="path", bytes_col="content", target_bytes=target_bytes, input_paths=dirs)
    return manifest(files, "path", "content")


def inspect_archive_files(spark: SparkSession, paths: str | Sequence[str], charset: str = "utf-8") -> DataFrame:
    """(fileName, text, md5) of every record of Avro archive files, read with their header schema."""
    return inspect(read_archives(spark, paths), name_col="fileName", charset=charset, keep=())


def word_count_archive_files(spark: SparkSession, paths: str | Sequence[str], out: str,
                             charset: str = "utf-8", schema_file: str | None = None) -> DataFrame:
    """Word totals over Avro archive files, written as WordCount records under ``out``."""
    path_list = [paths] if isinstance(paths, str) else list(paths)
    schema = _word_count_schema(spark, schema_file)
    write_word_counts(word_counts(read_archives(spark, path_list), "context", charset), out, schema, path_list)
    return read_avro(spark, out, schema)


def compact_by_directory(spark: SparkSession, data_dir: str, out: str | None = None,
                         target_bytes: int = DEFAULT_ARCHIVE_BYTES) -> DataFrame:
    """Pack files directory by directory: each directory gets its own archives.

    Archives of a directory go to ``out/archives/dir_key=<key>``, where the key
    is a hash of the directory (the summary table maps keys to directories).
    A directory larger than ``target_bytes`` is split over several archives,
    so a hot directory is written by several tasks.
    """
    out = out or run_dir(spark, "compact_by_directory")
    files = listed_files(spark, data_dir).withColumn("directory", parent_directory("path"))
    summary = files.groupBy("directory").agg(
        F.count(F.lit(1)).alias("files"), F.sum(F.octet_length("content")).cast("long").alias("bytes")
    ).withColumn("dir_key", F.substring(F.sha2("directory", 256), 1, 16))
    parts = summary.select(
        "directory", "dir_key", F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_bytes))).alias("_parts")
    )
    placed = join_small(files, parts, "directory").withColumn("_part", F.pmod(F.xxhash64("path"), F.col("_parts")))
    # One task per (directory, part), given as an explicit count so adaptive
    # execution does not merge the parts of a large directory back together.
    total_parts = int(parts.agg(F.sum("_parts")).first()[0] or 1)
    records = placed.select(
        F.col("path").alias("fileName"), F.col("content").alias("context"), "dir_key", "_part"
    ).repartition(total_parts, "dir_key", "_part")
    write_avro(records, f"{out}/archives", SMALL_FILE, partition_by=["dir_key"],
               input_paths=[table_path(data_dir, SMALL_FILES)])
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary").select("directory", "files", "bytes")


def recompact_archives(spark: SparkSession, data_dir: str, out: str | None = None,
                       target_bytes: int = DEFAULT_ARCHIVE_BYTES) -> DataFrame:
    """Rewrite all stored records into new archives sized ``target_bytes``.

    The old archives are only read; the manifest is read back from the new
    archives, so it shows what they really hold.
    """
    out = out or run_dir(spark, "recompact_archives")
    pack(stored_records(spark, data_dir), f"{out}/archives", name_col="file_name", target_bytes=target_bytes,
         input_paths=[table_path(data_dir, PACKED_FILES)])
    return manifest(read_archives(spark, f"{out}/archives"))


def compare_manifests(source: DataFrame, archived: DataFrame) -> DataFrame:
    """Each entry of a source manifest beside the entry that an archive holds for it.

    Equal entries meet first, as often as both sides have them. What is left
    is paired by name, so a damaged record shows its own MD5 and length; an
    entry without any record has nulls. Entries are counted before they are
    paired, so copies never meet all other copies.
    """
    entry = ["fileName", "md5", "bytes"]
    sides = source.select(*entry, F.lit(1).alias("s"), F.lit(0).alias("a")).unionByName(
        archived.select(*entry, F.lit(0).alias("s"), F.lit(1).alias("a"))
    )
    counted = sides.groupBy(*entry).agg(F.sum("s").alias("s"), F.sum("a").alias("a"))
    pair = ["fileName", "md5_source", "bytes_source", "md5_archive", "bytes_archive"]
    both = counted.select(
        "fileName", F.col("md5").alias("md5_source"), F.col("bytes").alias("bytes_source"),
        F.col("md5").alias("md5_archive"), F.col("bytes").alias("bytes_archive"), F.least("s", "a").alias("n"),
    )
    in_name = Window.partitionBy("fileName").orderBy("md5", "bytes")

    def left_over(more: str, less: str, side: str) -> DataFrame:
        rest = expand_counts(counted.select(*entry, (F.col(more) - F.col(less)).alias("n")), "n")
        return rest.select("fileName", F.col("md5").alias(f"md5_{side}"), F.col("bytes").alias(f"bytes_{side}"), F.row_number().over(in_name).alias("place"))

    damaged = left_over("s", "a", "source").join(left_over("a", "s", "archive"), ["fileName", "place"], "left")
    equal = expand_counts(both, "n").withColumn("same", F.lit(True))
    return equal.select(*pair, "same").unionByName(damaged.select(*pair, F.lit(False).alias("same")))


def archive_round_trip_check(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Pack the listed files, read the archives back and compare MD5 and length per entry."""
    out = out or run_dir(spark, "archive_round_trip_check")
    files = listed_files(spark, data_dir)
    pack(files, f"{out}/archives", name_col="path", bytes_col="content",
         input_paths=[table_path(data_dir, SMALL_FILES)])
    return compare_manifests(manifest(files, "path", "content"), manifest(read_archives(spark, f"{out}/archives")))


# ---------------------------------------------------------------- inspection


def inspect(records: DataFrame, name_col: str = "file_name", bytes_col: str = "context", charset: str = "utf-8",
            keep: Sequence[str] = ("archive", "record_no")) -> DataFrame:
    """(keep..., fileName, text, md5): name, decoded text and MD5 of each record's bytes."""
    return records.select(
        *keep,
        F.col(name_col).alias("fileName"),
        decode_text(bytes_col, charset).alias("text"),
        checksum(bytes_col).alias("md5"),
    )


def inspect_archive(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the stored records as archive files and list what they hold: name, UTF-8 text and MD5.

    The files keep each record's archive and number, and are read back with
    the schema in their headers.
    """
    out = out or run_dir(spark, "inspect_archive")
    records = stored_records(spark, data_dir).withColumnRenamed("file_name", "fileName")
    write_avro(records, f"{out}/archives", STORED_RECORD, input_paths=[table_path(data_dir, PACKED_FILES)])
    return inspect(read_archives(spark, f"{out}/archives"), name_col="fileName")


def inspect_archive_gbk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records decoded from GBK, for files written by GBK systems."""
    return inspect(stored_records(spark, data_dir), charset="gbk")


def record_token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, UTF-8 validity and token figures (all, empty, distinct) of every stored record."""
    records = stored_records(spark, data_dir).select(
        "archive", "record_no", "context", split_whitespace(decode_utf8("context")).alias("_t")
    )
    return records.select(
        "archive",
        "record_no",
        F.octet_length("context").cast("long").alias("bytes"),
        is_valid_utf8("context").alias("valid_utf8"),
        F.size("_t").cast("long").alias("tokens"),
        F.size(F.filter("_t", lambda t: t == "")).cast("long").alias("empty_tokens"),
        F.size(F.array_distinct("_t")).cast("long").alias("distinct_words"),
    )


def invalid_utf8_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that are not well-formed UTF-8, with the first bad byte and the repair count.

    The validity test is a built-in expression; only invalid records reach
    the small Python helper that locates the first bad byte.
    """
    bad = stored_records(spark, data_dir).where(~is_valid_utf8("context"))
    return bad.select(
        "archive",
        "record_no",
        F.col("file_name").alias("fileName"),
        F.octet_length("context").cast("long").alias("bytes"),
        first_bad_utf8_offset("context").alias("first_bad_offset"),
        replacement_count("context").alias("replacements"),
    )


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive: records, bytes, empty records, records that are not valid UTF-8, distinct names."""
    records = stored_records(spark, data_dir)
    return records.groupBy("archive").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.octet_length("context")).cast("long").alias("bytes"),
        F.sum((F.octet_length("context") == 0).cast("long")).alias("empty_records"),
        F.sum((~is_valid_utf8("context")).cast("long")).alias("invalid_utf8"),
        F.count_distinct("file_name").alias("names"),
    )


def latest_packed_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per packed file name, its latest record (greatest archive, then record_no) and version counts."""
    records = stored_records(spark, data_dir).withColumn("md5", checksum("context"))
    return records.groupBy("file_name").agg(
        F.max(F.struct("archive", "record_no", "md5")).alias("_latest"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("md5").alias("contents"),
    ).select(
        "file_name", "_latest.archive", "_latest.record_no", "_latest.md5", "versions", "contents"
    )


# ---------------------------------------------------------------- inbox reports


def listing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries a plain file scanner would skip or choke on: subdirectories, hidden names, empty files."""
    entries = load_table(spark, data_dir, SMALL_FILES)
    name = base_name("path")
    kind = (
        F.when(F.col("content").isNull(), F.lit("directory"))
        .when(name.startswith(".") | name.startswith("_"), F.lit("hidden"))
        .when(F.octet_length("content") == 0, F.lit("empty"))
    )
    return entries.select("path", kind.alias("kind")).where(F.col("kind").isNotNull())


def duplicate_content_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of listed files with identical bytes (by MD5) held under two or more paths."""
    files = listed_files(spark, data_dir).select("path", checksum("content").alias("md5"), F.octet_length("content").alias("len"))
    return files.groupBy("md5").agg(
        F.max("len").cast("long").alias("bytes"),
        F.count_distinct("path").alias("paths"),
        F.min("path").alias("first_path"),
    ).where(F.col("paths") >= 2)


def file_size_quantiles(spark: SparkSession, data_dir: str, probabilities: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate percentiles of listed file sizes (rank error 1/10000 of n)."""
    ps = [float(p) for p in probabilities]
    q = listed_files(spark, data_dir).agg(
        F.percentile_approx(F.octet_length("content"), F.array(*[F.lit(p) for p in ps]), QUANTILE_ACCURACY).alias("q")
    )
    return q.select(F.posexplode("q").alias("i", "bytes")).select(
        F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("i") + 1).alias("p"), F.col("bytes").cast("long")
    )


def already_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed files whose exact bytes are already stored in some archive record."""
    stored = stored_records(spark, data_dir).groupBy(checksum("context").alias("md5")).agg(
        F.count(F.lit(1)).alias("archived_copies")
    )
    files = listed_files(spark, data_dir).select(
        "path", checksum("content").alias("md5"), F.octet_length("content").cast("long").alias("bytes")
    )
    return files.join(stored, "md5").select("path", "md5", "bytes", "archived_copies")


def archive_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the manifest noted at packing time with the stored records, file name by file name.

    Equal entries (MD5 and length) cancel one for one. Of what remains, a noted
    and a stored entry make one ``changed``; the rest is ``missing`` (noted
    only) or ``extra`` (stored only). Files that match have no row.
    """
    noted = load_table(spark, data_dir, ARCHIVE_MANIFEST).select("file_name", "md5", "bytes", F.lit(1).alias("side"))
    stored = load_table(spark, data_dir, PACKED_FILES).select(
        "file_name", checksum("context").alias("md5"), F.octet_length("context").cast("long").alias("bytes"), F.lit(-1).alias("side")
    )
    left = noted.unionByName(stored).groupBy("file_name", "md5", "bytes").agg(F.sum("side").alias("n")).where("n != 0")
    sides = left.groupBy("file_name").agg(
        F.sum(F.greatest("n", F.lit(0))).alias("noted"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("stored")
    )
    changed = F.least("noted", "stored")
    return sides.select(
        "file_name", (F.col("noted") - changed).alias("missing"), (F.col("stored") - changed).alias("extra"), changed.alias("changed")
    )


def near_duplicate_file_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Pairs of listed files whose word sets have Jaccard similarity of at least ``threshold``."""
    pairs = near_duplicate_pairs(listed_files(spark, data_dir), "path", "content", threshold)
    return pairs.select(F.col("id_a").alias("path_a"), F.col("id_b").alias("path_b"), "jaccard")


def near_duplicate_clusters(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Families of near copies: files chained by pairs of similar word sets.

    Files with identical word sets join a family through their shared set,
    and similar sets are linked through the verified pair, so the graph has
    one link per file and per similar pair, never all pairs of a family.
    Returns (path, cluster, cluster_size) for families of two or more files,
    cluster being the family's smallest path.
    """
    sets = word_sets(listed_files(spark, data_dir), "path", "content")
    members = sets.select(F.col("id").alias("path"), "set_key")
    similar = similar_set_pairs(sets, threshold)
    pair_id = F.concat_ws(":", "a", "b")
    links = similar.select(F.col("a").alias("set_key"), pair_id.alias("via")).unionByName(
        similar.select(F.col("b").alias("set_key"), pair_id.alias("via"))
    )
    set_groups = linked_groups(members.select("set_key").distinct(), links, "set_key", "via")
    families = members.join(set_groups, "set_key")
    named = families.groupBy("group").agg(F.min("path").alias("cluster"), F.count(F.lit(1)).alias("cluster_size"))
    return (
        families.join(named, "group")
        .where(F.col("cluster_size") >= 2)
        .select("path", "cluster", "cluster_size")
    )


# ---------------------------------------------------------------- word counts


def check_int_counts(counts: DataFrame, count_col: str = "count") -> DataFrame:
    """Fail the job if a count does not fit the 32-bit ``int`` of WordCount."""
    c = F.col(count_col)
    return counts.withColumn(
        count_col,
        F.when(c > F.lit(INT_MAX), F.raise_error(F.concat(F.lit("word count exceeds 2147483647: "), c.cast("string"))))
        .otherwise(c),
    )


def write_word_counts(counts: DataFrame, out: str, schema: RecordSchema = WORD_COUNT,
                      input_paths: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write (word, count) as WordCount Avro records; counts above the int range fail."""
    write_avro(check_int_counts(counts), out, schema, input_paths=input_paths, mode=mode)


def _word_count_schema(spark: SparkSession, schema_file: str | None) -> RecordSchema:
    return load_schema(spark, schema_file) if schema_file else WORD_COUNT


def archive_word_count(spark: SparkSession, data_dir: str, out: str | None = None,
                       schema_file: str | None = None) -> DataFrame:
    """Count every word over all stored records and write WordCount records.

    ``schema_file`` names an ``.avsc`` (on any file system) to write with;
    by default the packaged WordCount schema is used.
    """
    out = out or run_dir(spark, "archive_word_count")
    schema = _word_count_schema(spark, schema_file)
    write_word_counts(word_counts(stored_records(spark, data_dir), "context"), f"{out}/word_count", schema,
                      [table_path(data_dir, PACKED_FILES)])
    return read_avro(spark, f"{out}/word_count", schema)


def pack_and_count_words(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Pack the listed files, then count words over the archives read back."""
    out = out or run_dir(spark, "pack_and_count_words")
    pack(listed_files(spark, data_dir), f"{out}/archives", name_col="path", bytes_col="content",
         input_paths=[table_path(data_dir, SMALL_FILES)])
    counts = word_counts(read_archives(spark, f"{out}/archives"), "context")
    write_word_counts(counts, f"{out}/word_count", input_paths=[f"{out}/archives"])
    return read_avro(spark, f"{out}/word_count", WORD_COUNT)


def word_count_by_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word within each stored record separately."""
    records = stored_records(spark, data_dir).select(
        "archive", "record_no", F.explode(tokens_of_bytes("context")).alias("word")
    )
    return records.groupBy("archive", "record_no", "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words over all stored records, ties by word in byte order."""
    counts = word_counts(stored_records(spark, data_dir), "context")
    return top_by_count(counts, "count", "word", n).select("rank", "word", "count")


def approx_top_words(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """About the ``n`` most frequent words with their counts.

    The counts come from the map-side-combined word count, which is exact and
    already cheaper than a sketch here: every task ships one partial count
    per distinct word it saw, and only ``n`` rows per task reach the top-k.
    """
    counts = word_counts(stored_records(spark, data_dir), "context")
    top = top_by_count(counts, "count", "word", n)
    return top.select("word", F.col("count").cast("double").alias("count_est"))


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of the number of distinct words; no shuffle of the words."""
    words = stored_records(spark, data_dir).select(F.explode(tokens_of_bytes("context")).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("words_est"))


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word: how many stored records contain it and how often it occurs in total."""
    per_record = word_count_by_record(spark, data_dir)
    return per_record.groupBy("word").agg(
        F.count(F.lit(1)).alias("records"), F.sum("count").alias("count")
    )


def _merged_parts(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the finished parts of a table of word totals."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/files-*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(status.getPath().getParent().getName().split("-")[1]) for status in found or [])


def merge_word_counts(files: DataFrame, table: str, input_paths: Sequence[str] = ()) -> int:
    """Add the words of files (path, content) to a table of word totals, each file once; returns how many were new.

    The table is a list of parts: word counts under ``table/counts-<n>`` and
    the files they came from under ``table/files-<n>``. A merge counts only
    files that no part has yet, compared by path and bytes and as often as
    they are listed, and writes one more part. Earlier parts are not touched.
    The list of files is written last, so a part is either whole or is written
    again by the next merge.
    """
    spark = files.sparkSession
    parts = _merged_parts(spark, table)
    entry = ["path", "md5"]
    listed = files.select("path", checksum("content").alias("md5")).groupBy(*entry).agg(F.count(F.lit(1)).alias("n"))
    listed = listed.withColumn("copies", F.col("n"))
    if parts:
        known = spark.read.parquet(*[f"{table}/files-{i}" for i in parts]).select(*entry, (-F.col("n")).alias("n"), F.lit(0).alias("copies"))
        listed = listed.unionByName(known).groupBy(*entry).agg(F.sum("n").alias("n"), F.sum("copies").alias("copies"))
    part = max(parts, default=-1) + 1
    checkpoint_root(spark)
    new = listed.where("n > 0").checkpoint()
    if parts and new.isEmpty():
        return 0
    contents = join_small(files.withColumn("md5", checksum("content")), new, entry)
    words = contents.select("n", "copies", F.explode(tokens_of_bytes("content")).alias("word"))
    # All copies of a file are read, but only the new ones count.
    places = words.groupBy("word", "n", "copies").agg(F.count(F.lit(1)).alias("places"))
    words = places.groupBy("word").agg(F.sum(F.expr("places div copies * n")).alias("count"))
    write_word_counts(words, f"{table}/counts-{part}", input_paths=input_paths)
    new.select(*entry, "n").write.mode("overwrite").parquet(f"{table}/files-{part}")
    return new.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def read_word_totals(spark: SparkSession, table: str) -> DataFrame:
    """Totals over all finished parts of a table of word counts; fails if one exceeds the int range."""
    parts = [f"{table}/counts-{i}" for i in _merged_parts(spark, table)]
    counts = read_avro(spark, parts, WORD_COUNT)
    totals = counts.groupBy("word").agg(F.sum(F.col("count").cast("long")).alias("count"))
    return check_int_counts(totals).select("word", F.col("count").cast("int").alias("count"))


def word_count_merge(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the words of newly listed files into the stored totals of the archives, which are counted only once."""
    table = table or f"{run_dir(spark, 'word_count_merge')}/word_totals"
    inputs = [table_path(data_dir, PACKED_FILES), table_path(data_dir, SMALL_FILES)]
    if not _merged_parts(spark, table):
        records = stored_records(spark, data_dir)
        place = F.concat_ws("#", "archive", F.col("record_no").cast("string"))
        merge_word_counts(records.select(place.alias("path"), F.col("context").alias("content")), table, inputs)
    merge_word_counts(listed_files(spark, data_dir), table, inputs)
    return read_word_totals(spark, table)


# ---------------------------------------------------------------- result SQL
# DuckDB statements over the input tables registered as views under their names.

LISTED_FILE_MANIFEST_SQL = """
SELECT path AS fileName, md5(content) AS md5, octet_length(content) AS bytes FROM small_files WHERE content IS NOT NULL
"""

ROUND_TRIP_SQL = """
SELECT path AS fileName, md5(content) AS md5_source, octet_length(content) AS bytes_source,
       md5(content) AS md5_archive, octet_length(content) AS bytes_archive, true AS same
FROM small_files WHERE content IS NOT NULL
"""

STORED_RECORD_MANIFEST_SQL = """
SELECT file_name AS fileName, md5(context) AS md5, octet_length(context) AS bytes FROM packed_files
"""

FILES_BY_DIRECTORY_SQL = """
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory, count(*) AS files, sum(octet_length(content)) AS bytes
FROM small_files WHERE content IS NOT NULL GROUP BY directory
"""

LISTING_AUDIT_SQL = """
SELECT path, kind FROM (
  SELECT path,
         CASE WHEN content IS NULL THEN 'directory'
              WHEN regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[._]') THEN 'hidden'
              WHEN octet_length(content) = 0 THEN 'empty' END AS kind
  FROM small_files)
WHERE kind IS NOT NULL
"""

DUPLICATE_CONTENT_SQL = """
SELECT md5(content) AS md5, max(octet_length(content)) AS bytes, count(DISTINCT path) AS paths, min(path) AS first_path
FROM small_files WHERE content IS NOT NULL GROUP BY md5(content) HAVING count(DISTINCT path) >= 2
"""

ALREADY_ARCHIVED_SQL = """
SELECT s.path, md5(s.content) AS md5, octet_length(s.content) AS bytes, p.n AS archived_copies
FROM small_files s JOIN (SELECT md5(context) AS m, count(*) AS n FROM packed_files GROUP BY m) p
  ON md5(s.content) = p.m
WHERE s.content IS NOT NULL
"""

MANIFEST_DIFFERENCES_SQL = """
WITH noted AS (SELECT file_name, md5, bytes FROM archive_manifest),
stored AS (SELECT file_name, md5(context) AS md5, octet_length(context) AS bytes FROM packed_files),
m AS (SELECT file_name, count(*) AS m FROM (FROM noted EXCEPT ALL FROM stored) GROUP BY file_name),
s AS (SELECT file_name, count(*) AS s FROM (FROM stored EXCEPT ALL FROM noted) GROUP BY file_name),
b AS (SELECT file_name, coalesce(m, 0) AS m, coalesce(s, 0) AS s FROM m FULL JOIN s USING (file_name))
SELECT file_name, m - least(m, s) AS missing, s - least(m, s) AS extra, least(m, s) AS changed FROM b
"""

LATEST_PACKED_VERSION_SQL = """
WITH r AS (SELECT archive, record_no, file_name, md5(context) AS md5 FROM packed_files),
g AS (SELECT file_name, count(*) AS versions, count(DISTINCT md5) AS contents FROM r GROUP BY file_name),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY archive DESC, record_no DESC) = 1)
SELECT l.file_name, l.archive, l.record_no, l.md5, g.versions, g.contents FROM l JOIN g USING (file_name)
"""
