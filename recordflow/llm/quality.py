"""Quality rules whose cutoffs are certified on labelled documents.

Every rule rejects documents with a high value of one measure. One half of a
group's labelled documents proposes combinations of cutoffs, from cautious to
bold. The other half tests them in that order: a combination is certified if,
by the exact binomial distribution, so few rejected good documents would be
unlikely were the true rate of false rejections above the limit. Tests end at
the first failure, so they need no correction for their number; the error rate
is divided by the number of groups only, and all certified cutoffs hold together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.rows import SPACE_PATTERN, cut, let, read_table

# A text fails outright with fewer words, or a larger share of repeated words.
MIN_WORDS = 10
MAX_REPEATED_SHARE = 0.20
WINDOW_WORDS = 5

# Cutoffs tested per rule: 1/LEVELS, 2/LEVELS, ... of the measure's range.
LEVELS = 25

# Bad documents that a cutoff must catch for each good one it rejects; one
# combination of cutoffs is proposed per value.
CAUTION = (1, 4, 16, 64, 256)

# Largest share of good documents that the rules may reject together, and the
# largest chance that the certified cutoffs of any group break that limit.
MAX_FALSE_REJECTIONS = 0.05
ERROR_RATE = 0.05

# Each measure lies between 0 and 1.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "exclamations": "try_divide(n_exclamations, n_words)",
}


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five words that occur twice or more in the text."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW_WORDS)]))

    def covered(at: Column) -> Column:
        """Words covered by windows that start at the sorted positions ``at``."""
        steps = F.transform(at, lambda p, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW_WORDS))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def positions(found: Column) -> Column:
        """Sorted positions of hashes that stand next to an equal one."""
        twice = F.filter(
            found,
            lambda w, i: (F.get(found, i + 1)["h"] == w["h"]).eqNullSafe(True)
            | ((i > 0) & (F.get(found, F.greatest(i - 1, F.lit(0)))["h"] == w["h"])),
        )
        return F.sort_array(F.transform(twice, lambda w: w["i"]))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(let(ordered, positions), covered)
        )

    return F.when(F.size(words) < WINDOW_WORDS + 1, F.lit(0)).otherwise(let(windows, count))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures of each text: counts of words, characters, symbols, repeated lines and repeated words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_exclamations": F.regexp_count(text, F.lit("!+")),
    }
    by_line = let(lines, lambda a: F.struct(F.size(a).alias("n"), (F.size(a) - F.size(F.array_distinct(a))).alias("dup")))
    by_word = let(
        F.array_remove(F.split(text, SPACE_PATTERN), ""),
        lambda w: F.struct(
            F.size(w).alias("n"), F.char_length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeated")
        ),
    )
    measured = docs.withColumns({**counts, "_lines": by_line, "_words": by_word})
    return measured.withColumns(
        {
            "n_words": F.col("_words.n").cast("long"),
            "word_chars": F.col("_words.chars").cast("long"),
            "n_symbols": F.col("n_symbols").cast("long"),
            "n_lines": F.col("_lines.n").cast("long"),
            "n_dup_lines": F.col("_lines.dup").cast("long"),
            "n_repeat_words": F.col("_words.repeated").cast("long"),
        }
    ).drop("_lines", "_words")


def base_failed() -> Column:
    """True for texts that are too short or repeat too many of their words."""
    too_short = F.col("n_words") < MIN_WORDS
    return too_short | (100 * F.col("n_repeat_words") > round(100 * MAX_REPEATED_SHARE) * F.col("n_words"))


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) of the binomial distribution with ``n`` trials, summed exactly in logarithms."""
    odds, none = math.log(rate) - math.log1p(-rate), n * math.log1p(-rate)

    def add(acc: Column, j: Column) -> Column:
        term = acc["term"] + F.log((n - j + 1) / j) + odds
        high = F.greatest(acc["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(F.least(acc["total"], term) - high))).alias("total"))

    start = F.struct(none.cast("double").alias("term"), none.cast("double").alias("total"))
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.exp(F.aggregate(steps, start, add, lambda acc: acc["total"]))


def _proposed_cutoffs(profiles: DataFrame) -> DataFrame:
    """Combinations (group, caution, levels by rule); one of less caution rejects all that one of more caution does."""
    values = profiles.select(
        "group", "good", "bad", F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("level")) for name in RULES])).alias("v")
    )
    counts = values.groupBy("group", "v.rule", "v.level").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    above = Window.partitionBy("group", "rule").orderBy(F.desc("level"))
    reached = counts.select("group", "rule", "level", F.sum("good").over(above).alias("k"), F.sum("bad").over(above).alias("caught"))
    gains = reached.where("level > 0").withColumn("caution", F.explode(F.array(*map(F.lit, CAUTION))))
    gains = gains.withColumn("gain", F.col("caught") - F.col("caution") * F.col("k")).where("gain > 0")
    best = gains.groupBy("group", "caution", "rule").agg(F.max_by("level", F.struct("gain", "level")).alias("level"))
    return best.groupBy("group", "caution").agg(F.map_from_entries(F.collect_list(F.struct("rule", "level"))).alias("levels"))


def certified_cutoffs(
    labelled: DataFrame,
    group_col: str,
    good_col: str,
    id_col: str = "doc_id",
    max_false_rejections: float = MAX_FALSE_REJECTIONS,
    error_rate: float = ERROR_RATE,
) -> DataFrame:
    """Cutoffs (group, rule, cutoff) certified on measured documents with a boolean ``good_col``.

    A hash of ``id_col`` decides whether a document proposes or tests. Of the
    certified combinations of a group, the boldest wins; a rule that rejects
    no more bad than good documents gets no cutoff.
    """
    level = {name: F.floor(F.least(F.lit(1.0), F.coalesce(F.expr(value), F.lit(0.0))) * LEVELS).cast("int") for name, value in RULES.items()}
    tests = F.pmod(F.xxhash64(id_col), F.lit(2)) == 1
    profiles = labelled.groupBy(F.col(group_col).alias("group"), tests.alias("tests"), *[at.alias(name) for name, at in level.items()])
    profiles = cut(profiles.agg(F.count_if(good_col).alias("good"), F.count_if(~F.col(good_col)).alias("bad")))
    groups = max(1, profiles.select("group").distinct().count())

    proposed = _proposed_cutoffs(profiles.where("not tests")).withColumnRenamed("group", "of")
    trials = profiles.where("tests").join(F.broadcast(proposed), F.col("group").eqNullSafe(F.col("of")))
    rejected = F.greatest(*[F.coalesce(F.col(name) >= F.element_at("levels", F.lit(name)), F.lit(False)).cast("int") for name in RULES])
    # Maps cannot be grouped by; all rows of one combination hold the same.
    trials = trials.groupBy("group", "caution").agg(
        F.first("levels").alias("levels"), F.sum("good").alias("n"), F.sum(F.col("good") * rejected).alias("k")
    )
    few = F.col("k") < max_false_rejections * F.col("n")
    passed = F.when(few, binomial_tail(F.col("k"), F.col("n"), max_false_rejections) <= error_rate / groups).otherwise(F.lit(False))
    sound = F.min(passed).over(Window.partitionBy("group").orderBy(F.desc("caution")))
    certified = trials.withColumn("sound", sound).where("sound").groupBy("group").agg(F.min_by("levels", "caution").alias("levels"))
    return certified.select("group", F.explode("levels").alias("rule", "level")).select("group", "rule", (F.col("level") / LEVELS).alias("cutoff"))


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame, group_col: str) -> DataFrame:
    """Add ``kept``: false if the text fails the base rules or reaches a cutoff of its group."""
    limits = cutoffs.groupBy("group").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_limits"))
    joined = measured.join(F.broadcast(limits), measured[group_col].eqNullSafe(limits["group"]), "left").drop("group")
    hits = [F.coalesce(F.expr(value) >= F.element_at("_limits", F.lit(name)), F.lit(False)) for name, value in RULES.items()]
    rejected = hits[0]
    for hit in hits[1:]:
        rejected = rejected | hit
    return joined.withColumn("kept", ~F.col("base_failed") & ~rejected).drop("_limits")


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_col: str = "lang",
    label_col: str = "quality",
) -> DataFrame:
    """Measure every text and decide which documents to keep.

    ``labels`` holds (``id_col``, ``label_col``) with 1 for good and 0 for bad
    documents; null labels are left out, and a document labelled twice counts
    with its lower label. Cutoffs are certified per value of ``group_col``
    (null is a group of its own) on labelled documents that pass the base
    rules; a group with too few labels for a proof gets no cutoffs and keeps
    whatever passes them.

    Returns one row per row of ``docs`` without its text: id, measures,
    ``base_failed`` and ``kept``. A null or empty text has no words and fails.
    ``group_col`` should have few values, such as languages: one row of
    cutoffs per value goes to every task.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(group_col).alias("stratum"), F.col(text_col).alias("text"))
    measured = cut(measure(rows).drop("text").withColumn("base_failed", base_failed()))
    good = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("label_id"))
    good = good.agg((F.min(label_col) == 1).alias("good"))
    labelled = measured.where(~F.col("base_failed")).join(good, F.col("doc_id") == F.col("label_id"))
    cutoffs = cut(certified_cutoffs(labelled, "stratum", "good"))
    return apply_cutoffs(measured, cutoffs, "stratum").withColumnRenamed("stratum", group_col).withColumnRenamed("doc_id", id_col)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return judge_quality(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang"
    )
