"""Hard negatives for contrastive training: rows of another label that lie close to an anchor, but not too close.

Every anchor is held against all rows. A task keeps one block of rows by
column and scans it for one anchor after the other, starting with the
dimensions in which the anchor is greatest. After a few dimensions, the least
and greatest that the remaining ones can still add tell which rows can matter;
all others leave the scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.rows import cut
from recordflow.llm.vectors import matrix, usable

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
LOW_PERCENT, HIGH_PERCENT = 50, 95

BLOCK_ROWS = 1 << 17  # rows that one task holds at once
LEAST_ROWS = 1 << 10  # smaller blocks aren't worth a task
STEP = 8  # dimensions read between two looks at the bounds

Survivors = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Block:
    """Some rows, ordered by label and stored by dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids, labels))
        self.ids, self.labels = ids[order], labels[order]
        self.columns = np.ascontiguousarray(vectors[order].T)
        self.least, self.most = self.columns.min(axis=1), self.columns.max(axis=1)

    def of_label(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, [label, label + 1]).tolist())

    def scan(self, anchor: np.ndarray, rows: np.ndarray, survivors: Survivors) -> tuple[np.ndarray, np.ndarray]:
        """Read dimensions by falling weight in the anchor; returns the rows that stay to the end and their scores.

        ``survivors`` gets the least and the greatest score each row can still
        reach, and tells which rows to go on with.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.least, anchor * self.most]), axis=0)[:, order]
        rest = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1), ends.dtype)], axis=1)
        scores = np.zeros(len(rows), self.columns.dtype)
        for start in range(0, len(order), STEP):
            read = order[start : start + STEP]
            part = self.columns[read] if len(rows) == len(self.ids) else self.columns[read[:, None], rows]
            scores = scores + anchor[read] @ part
            low, high = rest[:, min(start + STEP, len(order))]
            stay = survivors(scores + low, scores + high)
            if not stay.all():
                rows, scores = rows[stay], scores[stay]
            if not len(rows):
                break
        return rows, scores

    def first(self, rows: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        """Places of the ``count`` highest scores, ties by smaller id."""
        return np.lexsort((self.ids[rows], -scores))[:count]


def _nth_highest(values: np.ndarray, n: int) -> float:
    return np.partition(values, len(values) - n)[len(values) - n] if len(values) >= n else -math.inf


def nearest_of_label(block: Block, anchor_id: int, label: int, anchor: np.ndarray, count: int) -> Iterator[tuple[int, int]]:
    """(id, score) of the ``count`` nearest other rows of the label."""
    span = block.of_label(label)
    rows = np.arange(span.start, span.stop)
    rows = rows[block.ids[rows] != anchor_id]
    rows, scores = block.scan(anchor, rows, lambda low, high: high >= _nth_highest(low, count))
    for i in block.first(rows, scores, count):
        yield int(block.ids[rows[i]]), int(scores[i])


def highest_between(
    block: Block, label: int, anchor: np.ndarray, windows: list[tuple[int, int]], count: int
) -> Iterator[tuple[int, int, int]]:
    """(window, id, score) of the ``count`` highest scores within each window of scores, among rows of other labels."""
    span = block.of_label(label)

    def survivors(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        stay = np.zeros(len(low), bool)
        for least, most in windows:
            certain = _nth_highest(low[(low >= least) & (high <= most)], count)
            stay |= (low <= most) & (high >= max(least, certain))
        return stay

    rows = np.concatenate([np.arange(span.start), np.arange(span.stop, len(block.ids))])
    rows, scores = block.scan(anchor, rows, survivors)
    for k, (least, most) in enumerate(windows):
        within = np.flatnonzero((scores >= least) & (scores <= most))
        for i in within[block.first(rows[within], scores[within], count)]:
            yield k, int(block.ids[rows[i]]), int(scores[i])


def _against_blocks(
    points: DataFrame, anchors: DataFrame, blocks: int, number: type, search: Callable[[Block, dict], Iterator[tuple]], schema: str
) -> DataFrame:
    """Hold every anchor against every block of rows.

    Each task first reads its own block, then the anchors one batch after the
    other, so its memory doesn't grow with their number.
    """
    columns = ["id", "label", "vector", "scores"]
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    held = points.select(own, F.lit(0).alias("turn"), "id", "label", "vector", F.lit(None).cast("array<long>").alias("scores"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    asked = anchors.select(every, F.lit(1).alias("turn"), *columns)
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, ...]] = []
        block = None
        for batch in batches:
            turns = batch.column("turn").to_numpy()
            ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            if not len(turns):
                continue
            vectors = matrix(batch.column("vector")).astype(number)
            own = turns == 0
            if own.any():
                parts.append((ids[own], labels[own], vectors[own]))
            if own.all() or not parts:
                continue
            block = block or Block(*map(np.concatenate, zip(*parts, strict=True)))
            scores = batch.column("scores").to_pylist()
            found = []
            for i in np.flatnonzero(~own):
                anchor = {"id": int(ids[i]), "label": int(labels[i]), "vector": vectors[i], "scores": scores[i]}
                found += [(anchor["id"], *row) for row in search(block, anchor)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found, strict=True)], names)

    placed = held.unionByName(asked).repartitionById(blocks, F.col("block")).sortWithinPartitions("turn")
    return placed.select("turn", *columns).mapInArrow(run, schema)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels below it.

    Vectors are compared by inner product in fixed point (``SCALE`` steps to
    one), so scores are whole numbers and ties are real; ties go to the
    smaller id. An anchor's positives are its ``POSITIVES`` nearest other rows
    of its label; a positive's negatives are the ``NEGATIVES`` nearest rows of
    other labels with ``LOW_PERCENT`` to ``HIGH_PERCENT`` per cent of its
    score. Returns anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score; positives without negatives have no row.

    ``id_col`` and ``label_col`` are whole numbers. Rows with a null id, label
    or vector, with null or non-finite entries or with another length than
    most take no part. Rows that share the anchor's id are not its positives;
    of several anchors with one id, the least (label, vector) counts. An empty
    table gives an empty result.
    """
    known = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    points = usable(known.withColumn("_anchor", F.coalesce(is_anchor, F.lit(False))), vector_col).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("vector"),
        F.col("_anchor").alias("anchor"),
    )
    size = points.agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("length"), F.max(F.array_max(F.transform("vector", F.abs))).alias("most")
    ).first()
    # The smallest number type in which every sum of products is exact.
    reach = (size.length or 0) * (size.most or 0) ** 2
    if reach >= 1 << 63:
        raise OverflowError("scores of these vectors exceed 64-bit numbers; scale the vectors down first")
    number = np.float32 if reach < 1 << 24 else np.float64 if reach < 1 << 53 else np.int64
    slots = points.sparkSession.sparkContext.defaultParallelism
    blocks = max(math.ceil(size.rows / block_rows), min(slots, math.ceil(size.rows / LEAST_ROWS)), 1)

    def positives(block: Block, anchor: dict) -> Iterator[tuple]:
        return nearest_of_label(block, anchor["id"], anchor["label"], anchor["vector"], POSITIVES)

    def negatives(block: Block, anchor: dict) -> Iterator[tuple]:
        windows = [(-(-score * LOW_PERCENT // 100), score * HIGH_PERCENT // 100) for score in anchor["scores"]]
        return highest_between(block, anchor["label"], anchor["vector"], windows, NEGATIVES)

    anchors = points.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    anchors = anchors.withColumn("scores", F.lit(None).cast("array<long>"))
    near = _against_blocks(points, anchors, blocks, number, positives, "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = cut(near.withColumn("place", F.row_number().over(best) - 1).where(F.col("place") < POSITIVES))

    listed = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", "positive_score"))).alias("near"))
    asked = anchors.join(listed, F.col("id") == F.col("anchor_id")).withColumn("scores", F.col("near.positive_score"))
    below = _against_blocks(points, asked, blocks, number, negatives, "anchor_id long, place long, negative_id long, negative_score long")
    closest = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    below = below.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= NEGATIVES)
    return near.join(below, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
