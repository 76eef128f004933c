"""Near-duplicate detection over word sets with MinHash and banded LSH.

Documents with identical word sets are first collapsed to one representative,
so a file copied many times does not turn into a hot LSH bucket. MinHash
signatures are plain ``min`` aggregates of seeded ``xxhash64`` values; bands of
signature rows become bucket keys, and only documents sharing a bucket are
compared. Every candidate is then verified with the exact Jaccard similarity,
so no reported pair is an estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import decode_utf8, split_whitespace
from recordflow.operators.graph import materialize
from recordflow.session import checkpoint_root

# 12 bands of 6 rows (72 minhashes, few enough for whole-stage code
# generation): a pair with Jaccard 0.9 shares a bucket with probability above
# 0.9998, a pair at 0.7 with about 0.78, a pair at 0.3 with under 0.01.
DEFAULT_BANDS = 12
DEFAULT_ROWS = 6


def word_sets(files: DataFrame, id_col: str, bytes_col: str, min_words: int = 5) -> DataFrame:
    """(id, words, set_key): distinct non-empty tokens of each distinct id.

    ``set_key`` identifies the exact word set; ids with fewer than
    ``min_words`` distinct words are left out.
    """
    once = files.where(F.col(bytes_col).isNotNull()).dropDuplicates([id_col])
    words = F.array_sort(F.array_distinct(F.filter(split_whitespace(decode_utf8(bytes_col)), lambda w: w != "")))
    sets = (
        once.select(F.col(id_col).alias("id"), words.alias("words"))
        .where(F.size("words") >= min_words)
        .withColumn("set_key", F.sha2(F.concat_ws("\u0000", "words"), 256))
    )
    # Read by several branches of the search; computed once (decoding and
    # splitting every file is the expensive part) and kept in the checkpoint folder.
    checkpoint_root(files.sparkSession)
    return materialize(sets)


def _signatures(sets: DataFrame, num_hashes: int) -> DataFrame:
    rows = sets.select("set_key", F.explode("words").alias("w"))
    return rows.groupBy("set_key").agg(
        F.array(*[F.min(F.xxhash64("w", F.lit(i))) for i in range(num_hashes)]).alias("sig")
    )


def candidate_set_pairs(sets: DataFrame, bands: int = DEFAULT_BANDS, rows: int = DEFAULT_ROWS) -> DataFrame:
    """Pairs of distinct word sets (a < b) that share at least one LSH bucket."""
    distinct_sets = sets.select("set_key", "words").dropDuplicates(["set_key"])
    sig = _signatures(distinct_sets, bands * rows)
    band_keys = F.array(*[F.xxhash64(F.slice("sig", b * rows + 1, rows)) for b in range(bands)])
    buckets = sig.select("set_key", F.posexplode(band_keys).alias("band", "bucket"))
    a = buckets.select(F.col("set_key").alias("a"), "band", "bucket")
    b = buckets.select(F.col("set_key").alias("b"), "band", "bucket")
    return a.join(b, ["band", "bucket"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()


def similar_set_pairs(sets: DataFrame, threshold: float, bands: int = DEFAULT_BANDS, rows: int = DEFAULT_ROWS) -> DataFrame:
    """Candidate set pairs whose exact Jaccard similarity is at least ``threshold``."""
    words = sets.select("set_key", "words").dropDuplicates(["set_key"])
    cand = candidate_set_pairs(sets, bands, rows)
    with_words = (
        cand.join(words.select(F.col("set_key").alias("a"), F.col("words").alias("wa")), "a")
        .join(words.select(F.col("set_key").alias("b"), F.col("words").alias("wb")), "b")
    )
    inter = F.size(F.array_intersect("wa", "wb"))
    union = F.size("wa") + F.size("wb") - inter
    return with_words.select("a", "b", (inter / union).alias("jaccard")).where(F.col("jaccard") >= threshold)


def near_duplicate_pairs(
    files: DataFrame, id_col: str, bytes_col: str, threshold: float = 0.7, min_words: int = 5,
    bands: int = DEFAULT_BANDS, rows: int = DEFAULT_ROWS,
) -> DataFrame:
    """(id_a, id_b, jaccard) for distinct ids with id_a < id_b and jaccard >= threshold.

    Identical word sets (jaccard 1) are paired directly; other pairs come from
    LSH candidates verified exactly.
    """
    sets = word_sets(files, id_col, bytes_col, min_words)
    members = sets.select("id", "set_key")
    similar = similar_set_pairs(sets, threshold, bands, rows)
    across = (
        similar.join(members.select(F.col("set_key").alias("a"), F.col("id").alias("x")), "a")
        .join(members.select(F.col("set_key").alias("b"), F.col("id").alias("y")), "b")
        .select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "jaccard")
    )
    within = (
        members.alias("l")
        .join(members.alias("r"), "set_key")
        .where(F.col("l.id") < F.col("r.id"))
        .select(F.col("l.id").alias("id_a"), F.col("r.id").alias("id_b"), F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(within)
