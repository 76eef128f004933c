"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases, phrases into longer phrases, and so on. Where a
phrase begins depends only on a few neighbouring symbols, by deterministic
coin tossing, and a phrase is named by its content. So equal passages get
equal phrase names inside, wherever they stand in their texts. A fingerprint
is a fixed-size sample of a text's phrase names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.arrays import mix
from recordflow.llm.rows import read_table

# Phrases of these levels, of about 9 and 27 characters, make up a fingerprint.
LEVELS = (2, 3)
BINS = 128  # one hexadecimal digit each
BLOCK_CHARS = 1 << 19

_ONE, _STEP = np.uint64(1), np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64(2**64 - 1)


def _collapse_runs(names: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each run of equal symbols in a text by one symbol for its value and length."""
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(names))).astype(np.uint64)
    return np.where(length > 1, mix(names[first] + length * _STEP), names[first]), owner[first]


def _toss(labels: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """One round of coin tossing: the lowest bit that differs from the left neighbour's label, and its value."""
    left = np.empty_like(labels)
    left[1:] = labels[:-1]
    left[opens] = ~labels[opens]
    differ = labels ^ left
    lowest = differ & (~differ + _ONE)
    return np.bitwise_count(lowest - _ONE).astype(np.uint64) * np.uint64(2) + ((labels & lowest) > 0)


def _next_level(names: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parse symbols into phrases, which start at local maxima of the tossed labels."""
    names, owner = _collapse_runs(names, owner)
    opens = np.ones(len(names), bool)
    opens[1:] = owner[1:] != owner[:-1]
    labels = names
    for _ in range(3):  # 64 bits, then 128, 16 and 10 labels at most
        labels = _toss(labels, opens)
    peak = opens.copy()
    peak[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:]) & ~opens[2:]
    first = np.flatnonzero(peak)
    place = np.arange(len(names)) - np.repeat(first, np.diff(np.append(first, len(names))))
    return mix(np.add.reduceat(mix(names + place.astype(np.uint64) * _STEP), first)), owner[first]


def fingerprints(texts: list[str]) -> list[str]:
    """Fingerprints of texts: ``BINS`` hexadecimal digits, or '' for an empty text."""
    sizes = np.array([len(text) for text in texts])
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(points):
        return [""] * len(texts)
    names, owner = mix(points.astype(np.uint64)), np.repeat(np.arange(len(texts)), sizes)
    least = np.full(len(texts) * BINS, _EMPTY)
    for level in range(1, max(LEVELS) + 1):
        names, owner = _next_level(names, owner)
        if level in LEVELS:
            np.minimum.at(least, owner * BINS + (names % np.uint64(BINS)).astype(np.int64), names)
    least = least.reshape(-1, BINS)
    some = np.flatnonzero(sizes)
    rows = least[some]
    while (empty := rows == _EMPTY).any():  # an empty bin borrows from the next one
        rows = np.where(empty & (np.roll(rows, -1, axis=1) != _EMPTY), np.roll(rows, -1, axis=1) + _ONE, rows)
    digits = np.frombuffer(b"0123456789abcdef", np.uint8)[(mix(rows) >> np.uint64(60)).astype(np.int64)]
    result = [""] * len(texts)
    for i, row in zip(some.tolist(), digits, strict=True):
        result[i] = row.tobytes().decode()
    return result


def likeness(a: str, b: str) -> float:
    """Estimated share of phrases that two texts have in common, from their fingerprints, 0 to 1."""
    if not a or not b:
        return float(a == b)
    same = np.mean(np.frombuffer(a.encode(), np.uint8) == np.frombuffer(b.encode(), np.uint8))
    return float(max(0.0, (same - 1 / 16) / (15 / 16)))


def _in_slices(docs: DataFrame, slices: int) -> DataFrame:
    """Order rows (id, text) by id within slices of the id range, each followed by the next slice's first row.

    That extra row is marked ``ahead``; after the last slice comes the first
    row of all. At most one small row per slice passes through the driver.
    """
    cuts = docs.select(F.percentile_approx("id", [i / slices for i in range(1, slices)] or [0.5], 10_000)).first()[0]
    bounds = np.unique(np.array(cuts or [0], np.int64))

    @F.pandas_udf("int")
    def slice_of(ids):
        import pandas as pd

        return pd.Series(np.searchsorted(bounds, ids.fillna(np.iinfo(np.int64).min).astype("int64"), side="right"))

    ids = docs.select("id", F.xxhash64("text").alias("hash")).withColumn("slice", slice_of("id"))
    firsts = ids.groupBy("slice").agg(F.min(F.struct("id", "hash")).alias("first")).orderBy("slice").collect()
    before = [firsts[i - 1].slice for i in range(len(firsts))]
    heads = docs.sparkSession.createDataFrame(
        [(row.first.id, row.first.hash, to) for row, to in zip(firsts, before, strict=True)],
        f"head_id {docs.schema['id'].dataType.simpleString()}, head_hash long, also int",
    )
    sliced = docs.withColumns({"hash": F.xxhash64("text"), "slice": slice_of("id")})
    marked = sliced.join(F.broadcast(heads), F.col("id").eqNullSafe(F.col("head_id")) & (F.col("hash") == F.col("head_hash")), "left")
    own = F.struct(F.col("slice").alias("slice"), F.lit(False).alias("ahead"))
    copy = F.struct(F.col("also").alias("slice"), F.lit(True).alias("ahead"))
    places = F.when(F.col("also").isNull(), F.array(own)).otherwise(F.array(own, copy))
    placed = marked.select("id", "text", "hash", F.explode(places).alias("at")).select("at.slice", "at.ahead", "id", "hash", "text")
    return placed.repartition("slice").sortWithinPartitions("slice", "ahead", F.asc_nulls_first("id"), "hash")


def with_next_text(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str, str]]:
    """(id, text, next text) of every row that isn't marked ``ahead``."""
    last = None
    for batch in batches:
        for at, ahead, id_, text in zip(*[batch.column(c) for c in ("slice", "ahead", "id", "text")], strict=True):
            row = (at.as_py(), ahead.as_py(), id_.as_py(), text.as_py())
            if last and last[0] == row[0] and not last[1]:
                yield last[2], last[3], row[3]
            last = row


def edit_tail(text: str, following: str) -> str:
    """Replace the last quarter of a text by as many characters from the start of another."""
    changed = len(text) // 4
    return text[: len(text) - changed] + following[:changed]


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and its edited form, and compare them.

    The edited form has its last quarter replaced by the start of the next
    text in ascending order of the integer id (after the last: the first).
    Returns (``id_col``, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next). Null texts count as empty,
    null ids come first, rows with one id are ordered by a hash of their text.
    """
    slices = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if rows.isEmpty():
        slices = 1
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kind = rows.schema["id"].dataType

    def finish(held: list[tuple[object, str, str]]) -> pa.RecordBatch:
        edited = [edit_tail(text, following) for _, text, following in held]
        own, changed = fingerprints([row[1] for row in held] + [held[-1][2]]), fingerprints(edited)
        columns = [
            pa.array([row[0] for row in held], pa.int64()),
            pa.array([len(row[1]) for row in held], pa.int64()),
            pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
            pa.array(own[:-1]),
            pa.array(changed),
            pa.array([likeness(a, b) for a, b in zip(own, changed, strict=False)]),
            pa.array([likeness(a, b) for a, b in zip(own, own[1:], strict=False)]),
        ]
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, chars = [], 0
        for row in with_next_text(batches):
            if held and (chars > BLOCK_CHARS or held[-1][2] != row[1]):  # a new slice breaks the chain of texts
                yield finish(held)
                held, chars = [], 0
            held.append(row)
            chars += len(row[1])
        if held:
            yield finish(held)

    schema = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _in_slices(rows, slices).mapInArrow(run, schema).select(F.col("id").cast(kind).alias(id_col), *names[1:])


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited forms."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))
