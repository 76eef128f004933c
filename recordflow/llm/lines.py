"""Removal of lines that many documents share.

Lines travel as hashes only. Hashes are range-partitioned and sorted by hash,
document and position, so equal lines stand next to each other and the first
document of each run keeps its line. What goes back to the documents is a
bitmap of kept lines, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.rows import ROW_HASH, ROW_ID, ROW_KEY, SPACES, ascii_lower, cut, join_by_row, keyed, let, read_table

MIN_CHARS = 20
MIN_DOCUMENTS = 3

# A line is hot if it makes up more than this share of all lines; so there
# are at most 1 / HOT_SHARE hot lines, whatever the size of the corpus.
HOT_SHARE = 1e-4
HOT_LEAST = 200
HOT_SAMPLE_ROWS = 1_000_000


def _line_hashes(docs: DataFrame, text_col: str, min_chars: int) -> DataFrame:
    lines = docs.select(*ROW_KEY, F.posexplode(F.split(F.coalesce(text_col, F.lit("")), "\n")).alias("pos", "line"))
    line_key = ascii_lower(F.btrim("line", F.lit(SPACES)))
    keys = lines.select(*ROW_KEY, "pos", line_key.alias("key")).where(F.char_length("key") >= min_chars)
    # Two hashes with different seeds: 128 bits, so unequal lines don't meet.
    return keys.select(*ROW_KEY, "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), F.col("key")).alias("h2"))


def _hot_lines(lines: DataFrame) -> DataFrame:
    """Hashes of lines too frequent for one task, from a sample that grows no larger than a fixed size."""
    share = min(1.0, HOT_SAMPLE_ROWS / max(1, lines.count()))
    drawn = F.pmod(F.xxhash64(*ROW_KEY, "pos"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = lines.where(drawn)
    least = max(HOT_LEAST * share, HOT_SHARE * share * lines.count(), 2)
    return sample.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > least).select("h1", "h2")


def repeated_lines(docs: DataFrame, text_col: str, min_chars: int, min_documents: int) -> DataFrame:
    """Positions of lines to drop, as (row key, pos); ``docs`` must be keyed."""
    lines = cut(_line_hashes(docs, text_col, min_chars))
    hot = F.broadcast(cut(_hot_lines(lines)))

    # Hot lines are summed up per task and answered from that small table.
    owners = lines.join(hot, ["h1", "h2"]).select("h1", "h2", ROW_ID).distinct()
    totals = owners.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("documents"), F.max(ROW_ID).alias("keeper"))
    hot_drops = lines.join(F.broadcast(totals), ["h1", "h2"]).where(
        (F.col("documents") >= min_documents) & ~F.col(ROW_ID).eqNullSafe(F.col("keeper"))
    )

    # All others: equal hashes meet in one range, latest document first.
    ordered = (
        lines.join(hot, ["h1", "h2"], "left_anti")
        .repartitionByRange("h1", "h2")
        .sortWithinPartitions("h1", "h2", F.desc_nulls_last(ROW_ID), "pos")
    )
    same_line = Window.partitionBy("h1", "h2")
    place = F.dense_rank().over(same_line.orderBy(F.desc_nulls_last(ROW_ID)))
    drops = (
        ordered.withColumn("place", place)
        .withColumn("documents", F.max("place").over(same_line))
        .where((F.col("documents") >= min_documents) & (F.col("place") > 1))
    )
    return drops.select(*ROW_KEY, "pos").unionByName(hot_drops.select(*ROW_KEY, "pos"))


def keep_bitmaps(drops: DataFrame) -> DataFrame:
    """One compressed bitmap per document: only 64-line words that lose a line are stored; set bits are kept lines."""
    word = F.floor(F.col("pos") / 64).cast("int").alias("word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("pos") % 64)
    words = drops.groupBy(*ROW_KEY, word).agg(F.bitwise_not(F.bit_or(bit)).alias("keep"))
    return words.groupBy(*ROW_KEY).agg(F.map_from_entries(F.collect_list(F.struct("word", "keep"))).alias("keep"))


def _kept_lines(lines: Column, keep: Column) -> Column:
    last = F.floor((F.size(lines) - 1) / 64).cast("int")
    dense = F.transform(F.sequence(F.lit(0), last), lambda w: F.coalesce(F.element_at(keep, w), F.lit(-1).cast("long")))

    def stays(bits: Column, pos: Column) -> Column:
        word = F.get(bits, F.floor(pos / 64).cast("int"))
        return F.getbit(word, pos % 64) == 1

    return let(dense, lambda bits: F.filter(lines, lambda _, pos: stays(bits, pos)))


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove lines that at least ``min_documents`` documents hold, except in the document with the largest id.

    Lines are compared with white space stripped at both ends and A-Z in lower
    case; lines with fewer than ``min_chars`` characters always stay. Returns
    every row of ``docs`` with the remaining text and two more columns:
    ``n_lines`` (before removal) and ``n_dropped``.

    A null or empty text is one empty line and comes back as ''. Rows with the
    same id count as one document, and null ids as one document that sorts
    last. A line may be repeated in its document: all its places are dropped
    or kept together. Documents that lose every line stay, with empty text.
    """
    rows = keyed(docs, id_col, text_col)
    keep = keep_bitmaps(repeated_lines(rows.select(*ROW_KEY, text_col), text_col, min_chars, min_documents))
    joined = join_by_row(rows, keep.withColumnRenamed("keep", "_keep"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    result = let(
        F.split(text, "\n"),
        lambda lines: F.when(
            F.col("_keep").isNull(), F.struct(text.alias("text"), F.size(lines).alias("before"), F.size(lines).alias("after"))
        ).otherwise(
            let(
                _kept_lines(lines, F.col("_keep")),
                lambda kept: F.struct(F.array_join(kept, "\n").alias("text"), F.size(lines).alias("before"), F.size(kept).alias("after")),
            )
        ),
    )
    counted = joined.withColumn("_result", result)
    return counted.withColumns(
        {
            text_col: F.col("_result.text"),
            "n_lines": F.col("_result.before").cast("long"),
            "n_dropped": (F.col("_result.before") - F.col("_result.after")).cast("long"),
        }
    ).drop("_keep", "_result", ROW_ID, ROW_HASH)


def line_dedup_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines before removal, lines dropped, and a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
