"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, data folder) and returns a DataFrame; it works
on all that the stage before it kept. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.lines import drop_repeated_lines
from recordflow.llm.packing import pack_documents
from recordflow.llm.rows import read_table
from recordflow.llm.similar import drop_similar_documents
from recordflow.llm.substrings import drop_repeated_passages
from recordflow.llm.toxicity import score_toxicity, train_toxicity_model
from recordflow.session import run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Shingles and similarity of near duplicates.
SIMILAR_WORDS = 5
SIMILAR_PERCENT = 80


def _as_documents(docs: DataFrame) -> DataFrame:
    """The columns of ``documents``, with the number of characters of the present text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that score as toxic; learns from the labelled ones."""
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model, keep_columns=True).where("score < 0.5").select(*COLUMNS)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that several documents share, except in one of them."""
    return _as_documents(drop_repeated_lines(docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id."""
    return drop_similar_documents(docs, size=SIMILAR_WORDS, min_percent=SIMILAR_PERCENT).select(*COLUMNS)


def drop_common_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur more than once; documents left without a word go."""
    return _as_documents(drop_repeated_passages(docs)).where("text != ''")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences, with their token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", drop_common_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again for the next stage."""
    docs, out = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/stage-{i}")
        docs = spark.read.parquet(f"{out}/stage-{i}")
    return docs
