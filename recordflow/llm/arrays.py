"""Text columns as numpy arrays, for operators that run on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15

# Random numbers for each byte at each of the first places of a word; later places are rare and computed.
_CODED = 64
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 64, _CODED * 256, dtype=np.uint64)


def blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string array (null: empty) into blocks: first row, end row, UTF-8 bytes, byte offsets of the texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        end = min(len(texts), max(end, first + 1))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unicode code points of UTF-8 bytes, and the texts' offsets among them."""
    heads = (data & 0xC0) != 0x80
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le", "surrogatepass"), np.uint32)
    return points, np.concatenate(([0], np.cumsum(heads)))[offsets]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges (starts, ends) of all words, and each text's offsets among the words."""
    inside = ~_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]  # a word ends where its text ends
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges in order, none overlapping the next; equal bytes have equal hashes wherever they stand.

    Each byte adds a random number for its value and place in the range. No
    pattern of letters makes such sums meet, as it can for sums of powers.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    if len(starts):
        begins = starts.astype(np.int32)
        place = np.arange(len(data), dtype=np.int32)
        place[starts[0] :] -= np.repeat(begins, np.diff(np.append(begins, len(data))))
        parts = _BYTE_CODES[(place & (_CODED - 1)) * 256 + data]
        far = np.flatnonzero(place >= _CODED)
        parts[far] = mix((place[far].astype(np.uint64) << np.uint64(8) | data[far]) * np.uint64(_BASE))
        np.cumsum(parts, out=sums[1:])
    return mix((sums[ends] - sums[starts]) + (ends - starts).astype(np.uint64))


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` values (none if there are fewer)."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total = (total + hashes[k : len(hashes) - n + 1 + k]) * np.uint64(_BASE)
    return mix(total)


def per_batch(work: Callable[[pa.RecordBatch], pa.RecordBatch | None]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that applies ``work`` to every batch that has rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (result := work(batch)) is not None:
                yield result
        # The process waits for further tasks; until then, others need the memory that Arrow would keep.
        batch = result = None
        pa.default_memory_pool().release_unused()

    return run
