"""Bloom filters of keys, to leave out early what no later join can match."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from recordflow.llm.arrays import mix, per_batch

# Bits per key, and the greatest size of a filter. A fuller filter lets more
# through, but never holds back a key that it was given.
FILTER_BITS = 16
FILTER_SEEDS = (1, 2, 3)
FILTER_BLOCK = 1 << 20
FILTER_MOST = 1 << 30


def _slots(keys: np.ndarray, size: int) -> np.ndarray:
    """Places of keys in a filter of ``size`` bits, a power of two; one row per seed."""
    return np.stack([mix(keys ^ np.uint64(seed << 40)) & np.uint64(size - 1) for seed in FILTER_SEEDS]).astype(np.int64)


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """A Bloom filter of 64-bit keys (the only column) as packed bits: built in blocks on the executors, and never larger than ``FILTER_MOST``."""
    count = max(1, keys.count())
    size = min(FILTER_MOST, max(FILTER_BLOCK, 1 << (FILTER_BITS * count - 1).bit_length()))

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        slots = np.unique(_slots(batch.column(0).to_numpy().view(np.uint64), size))
        return pa.RecordBatch.from_arrays([pa.array(slots // FILTER_BLOCK), pa.array((slots % FILTER_BLOCK).astype(np.int32))], ["block", "bit"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            block, bit = batch.column("block").to_numpy(), batch.column("bit").to_numpy()
            for b in np.unique(block).tolist():
                held.setdefault(b, np.zeros(FILTER_BLOCK, bool))[bit[block == b]] = True
        for b, bits in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([b]), pa.array([np.packbits(bits).tobytes()])], ["block", "bits"])

    placed = keys.mapInArrow(per_batch(place), "block long, bit int").repartition("block")
    whole = np.zeros(size // 8, np.uint8)
    for row in placed.mapInArrow(fill, "block long, bits binary").toLocalIterator():
        whole[row.block * FILTER_BLOCK // 8 : (row.block + 1) * FILTER_BLOCK // 8] = np.frombuffer(row.bits, np.uint8)
    return whole


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys a filter may hold; it says so of all it does hold, and of few others."""
    slots = _slots(keys, len(bits) * 8)
    return (bits[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).all(axis=0)
