"""Removal of passages that occur elsewhere, by exact counts of word windows.

Consecutive windows of a text mostly share their minimiser, the first of all
word groups inside the window in an order given by hashes. Equal windows have
equal minimisers, so all windows of one minimiser can be compared in one
bucket, and a run of windows travels there as one packed string of words. A
minimiser that occurs only once in the corpus cannot belong to a repeated
window; nearly all of its windows do not travel.

Word groups of frequent phrases come last in the order. A window that holds a
part of such a phrase then goes to the bucket of its own words, and only
windows inside the phrase, which are the same few everywhere, meet in a bucket
of the phrase. Each task sends equal strings once, with their number.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.arrays import blocks, per_batch, shingles, word_hashes, words
from recordflow.llm.filters import bloom_filter, may_hold
from recordflow.llm.rows import ROW_HASH, ROW_ID, ROW_KEY, cut, join_by_row, keyed, read_table
from recordflow.operators.join import join_counted

WINDOW_WORDS = 35
GROUP_WORDS = 8

# Windows that one packed string holds at most: one bit each in the answer.
RUN_WINDOWS = 64

# Texts from which frequent word groups are learnt, and how often a group has to occur in them.
# The sample only decides which bucket a window goes to, never whether it is found.
SAMPLE_TEXTS = 10_000
FREQUENT_LEAST = 20
FREQUENT_SHARE = 4e-6

# Packed bytes that one task compares at once.
CHUNK_BYTES = 1 << 23

_LAST = np.uint64(1 << 63)


def window_runs(data: np.ndarray, offsets: np.ndarray, size: int, group: int, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser: (text, first window, number of windows, minimiser); and the words' ranges."""
    starts, ends, texts = words(data, offsets)
    order = shingles(word_hashes(data, starts, ends), group) >> np.uint64(1)
    span = size - group + 1
    if len(order) < span:
        none = np.empty(0, np.int64)
        return none, none, none, np.empty(0, np.uint64), starts, ends, texts
    if len(frequent):
        often = frequent[np.minimum(np.searchsorted(frequent, order), len(frequent) - 1)] == order
        order = np.where(often, order | _LAST, order)
    least, spot, width = order, np.arange(len(order)), 1
    while width < span:  # leftmost minima over doubling widths
        step = min(width, span - width)
        left = least[:-step] <= least[step:]
        least, spot = np.where(left, least[:-step], least[step:]), np.where(left, spot[:-step], spot[step:])
        width += step
    counts = np.maximum(np.diff(texts) - size + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    least, spot = least[texts[owner] + place], spot[texts[owner] + place]
    new = np.ones(len(least), bool)
    new[1:] = (spot[1:] != spot[:-1]) | (owner[1:] != owner[:-1])
    if span > RUN_WINDOWS:
        within = np.arange(len(least)) - np.maximum.accumulate(np.where(new, np.arange(len(least)), 0))
        new |= within % RUN_WINDOWS == 0
    first = np.flatnonzero(new)
    return owner[first], place[first], np.diff(np.append(first, len(least))), least[first], starts, ends, texts


def _key_schema(rows: DataFrame) -> str:
    return f"{ROW_ID} {rows.schema[ROW_ID].dataType.simpleString()}, {ROW_HASH} long"


def _frequent_groups(texts: DataFrame, group: int) -> np.ndarray:
    """Word groups of phrases that many texts share, sorted; learnt from a bounded sample."""
    share = min(1.0, SAMPLE_TEXTS / max(1, texts.count()))
    drawn = texts.where(F.pmod(F.xxhash64(*ROW_KEY, F.lit(3)), F.lit(1_000_000)) < int(share * 1_000_000) + 1)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for _, _, data, offsets in blocks(batch.column("text")):
            starts, ends, _ = words(data, offsets)
            found.append(shingles(word_hashes(data, starts, ends), group) >> np.uint64(1))
        values, n = np.unique(np.concatenate(found), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["value", "n"])

    counts = cut(drawn.select("text").mapInArrow(per_batch(work), "value long, n long").groupBy("value").agg(F.sum("n").alias("n")).where("n > 1"))
    least = max(FREQUENT_LEAST, FREQUENT_SHARE * (counts.agg(F.sum("n")).first()[0] or 0))
    return np.sort(counts.where(F.col("n") > least).select("value").toArrow()["value"].to_numpy().view(np.uint64))


def _shared_minimisers(texts: DataFrame, size: int, group: int, frequent: np.ndarray) -> DataFrame:
    """Minimisers of more than one run."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [window_runs(data, offsets, size, group, frequent)[3] for _, _, data, offsets in blocks(batch.column("text"))]
        values, n = np.unique(np.concatenate(found), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n > 1)], ["least", "twice"])

    met = texts.select("text").mapInArrow(per_batch(work), "least long, twice boolean")
    return met.groupBy("least").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("twice")).where("n > 1 OR twice").select("least")


class _Packer:
    """Finds the runs of a block of texts that may be repeated, with the words of all their windows."""

    def __init__(self, spark: SparkSession, bits: np.ndarray, size: int, group: int, frequent: np.ndarray):
        self.bits, self.frequent = spark.sparkContext.broadcast(bits), frequent
        self.size, self.group = size, group

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, bytes]]:
        """(text, first window, minimiser, packed words)."""
        owner, place, n, least, starts, ends, texts = window_runs(data, offsets, self.size, self.group, self.frequent)
        kept = np.flatnonzero(may_hold(self.bits.value, least)) if len(least) else []
        if not len(kept):
            return
        owner, place, n, least = owner[kept], place[kept], n[kept], least[kept].view(np.int64)
        first = texts[owner] + place
        raw = data.tobytes()
        spans = zip(owner.tolist(), place.tolist(), least.tolist(), starts[first].tolist(), ends[first + n + self.size - 2].tolist(), strict=True)
        for text, window, minimiser, begin, end in spans:
            yield text, window, minimiser, b" ".join(raw[begin:end].split())


def _name(packed: bytes) -> bytes:
    """128 bits that stand for a packed string."""
    return hashlib.blake2b(packed, digest_size=16).digest()


def _pack_runs(texts: DataFrame, packer: _Packer) -> DataFrame:
    """Send runs on their way as (bucket, packed words, copies); a batch sends equal strings once."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[tuple[int, bytes]] = Counter()
            held = 0
            for _, _, data, offsets in blocks(batch.column("text")):
                for _, _, bucket, packed in packer.runs(data, offsets):
                    found[bucket, packed] += 1
                    held += len(packed)
                if held > 4 * CHUNK_BYTES:
                    yield from _packed_batches(found)
                    found, held = Counter(), 0
            yield from _packed_batches(found)

    return texts.select("text").mapInArrow(work, "bucket long, packed binary, copies long")


def _packed_batches(found: Counter[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
    if found:
        buckets, packed = zip(*found, strict=True)
        columns = [pa.array(buckets, pa.int64()), pa.array(packed, pa.binary()), pa.array(found.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "packed", "copies"])


def _equal_neighbours(order: np.ndarray, same: np.ndarray, raw: list[bytes]) -> np.ndarray:
    """Which windows, in sorted order, really equal another one with their hash and bucket."""
    twice = np.zeros(len(order), bool)
    at = np.flatnonzero(same)
    for i in at.tolist():
        if raw[order[i]] == raw[order[i + 1]]:
            twice[i] = twice[i + 1] = True
    # Different words with one hash may stand between equal ones; such a group is counted by its words.
    for i in at[~twice[at] | ~twice[at + 1]].tolist():
        first = last = i
        while first and same[first - 1]:
            first -= 1
        while last < len(same) and same[last]:
            last += 1
        counts = Counter(raw[j] for j in order[first : last + 1])
        twice[first : last + 1] = [counts[raw[j]] > 1 for j in order[first : last + 1]]
    return twice


def repeated_windows(packed: list[bytes], copies: np.ndarray, bucket: np.ndarray, size: int) -> np.ndarray:
    """For each packed run a bit mask of its windows that occur elsewhere, sorted and compared within buckets.

    Strings are different within a bucket; ``copies`` tells how often each occurs.
    """
    masks = np.zeros(len(packed), np.int64)
    owner, window, hashes, spans = [], [], [], []
    for first, _, data, offsets in blocks(pa.array(packed, pa.binary()).cast(pa.string())):
        starts, ends, texts = words(data, offsets)
        found = shingles(word_hashes(data, starts, ends), size)
        counts = np.diff(texts) - size + 1
        run = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        word = texts[run] + place
        owner.append(run + first), window.append(place), hashes.append(found[word])
        spans.append(np.stack([starts[word], ends[word + size - 1]]) - offsets[run])
    owner, window, hashes, spans = (np.concatenate(parts, axis=-1) for parts in (owner, window, hashes, spans))
    group = bucket[owner]
    order = np.lexsort((hashes, group))
    same = (hashes[order][1:] == hashes[order][:-1]) & (group[order][1:] == group[order][:-1])
    alike = np.zeros(len(order), bool)
    alike[1:] |= same
    alike[:-1] |= same
    raw = {int(i): packed[owner[i]][spans[0, i] : spans[1, i]] for i in order[alike]}
    twice = np.zeros(len(order), bool)
    twice[order] = _equal_neighbours(order, same, raw)
    twice |= copies[owner] > 1
    np.bitwise_or.at(masks, owner[twice], np.int64(1) << window[twice])
    return masks


def _compare_in_buckets(runs: DataFrame, size: int) -> DataFrame:
    """(name, mask, copies) of packed strings with repeated windows; buckets arrive sorted and are compared whole."""

    def summed(table: pa.Table) -> pa.Table:
        return table.group_by(["bucket", "packed"]).aggregate([("copies", "sum")]).rename_columns(["bucket", "packed", "copies"]).sort_by("bucket")

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        packed = table["packed"].to_pylist()
        masks = repeated_windows(packed, table["copies"].to_numpy(), table["bucket"].to_numpy(), size)
        hit = np.flatnonzero(masks)
        if len(hit):
            names = pa.array([_name(packed[i]) for i in hit], pa.binary())
            yield pa.RecordBatch.from_arrays([names, pa.array(masks[hit]), pa.array(table["copies"].to_numpy()[hit])], ["name", "mask", "copies"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        limit = CHUNK_BYTES
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(x.nbytes for x in held) < limit:
                continue
            table = summed(pa.Table.from_batches(held))
            buckets = table["bucket"].to_numpy()
            whole = int(np.searchsorted(buckets, buckets[-1]))  # the last bucket may go on
            if whole:
                yield from compare(table.slice(0, whole))
            held = table.slice(whole).combine_chunks().to_batches()
            limit = max(CHUNK_BYTES, 2 * sum(x.nbytes for x in held))
        if held:
            yield from compare(summed(pa.Table.from_batches(held)))

    return runs.mapInArrow(run, "name binary, mask long, copies long")


def _places(texts: DataFrame, packer: _Packer) -> DataFrame:
    """(row key, first, name) of all runs that may be repeated."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [
            (begin + text, window, _name(packed))
            for begin, _, data, offsets in blocks(batch.column("text"))
            for text, window, _, packed in packer.runs(data, offsets)
        ]
        rows, firsts, names = zip(*found, strict=True) if found else ((), (), ())
        keys = [batch.column(k).take(pa.array(rows, pa.int64())) for k in ROW_KEY]
        return pa.RecordBatch.from_arrays([*keys, pa.array(firsts, pa.int32()), pa.array(names, pa.binary())], [*ROW_KEY, "first", "name"])

    return texts.mapInArrow(per_batch(work), f"{_key_schema(texts)}, first int, name binary")


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW_WORDS, group: int = GROUP_WORDS
) -> DataFrame:
    """Remove every word inside a window of ``size`` words that also starts anywhere else.

    "Anywhere else" includes other places of the same text and repeated rows.
    Windows are judged on the input, so all copies of a passage go. Words are
    runs without ASCII white space. Returns every row of ``docs`` with the
    remaining words joined by one blank, and two more columns: ``n_words``
    (before) and ``n_removed``, in place of any that ``docs`` has by these names. A text from which nothing is removed loses
    only its extra white space; a null or empty text comes back as ''.
    """
    rows = keyed(docs, id_col, text_col)
    texts = rows.select(*ROW_KEY, F.coalesce(text_col, F.lit("")).alias("text"))
    frequent = _frequent_groups(texts, group)
    shared = cut(_shared_minimisers(texts, size, group, frequent))
    packer = _Packer(docs.sparkSession, bloom_filter(shared), size, group, frequent)
    packed = _pack_runs(texts, packer)
    masks = cut(_compare_in_buckets(packed.repartition("bucket").sortWithinPartitions("bucket"), size))
    repeated = join_counted(_places(texts, packer), masks, "name", "copies")
    # Repeated rows find the same windows; a set holds them once.
    repeated = cut(repeated.groupBy(*ROW_KEY).agg(F.collect_set(F.struct("first", "mask")).alias("found")))

    def remove(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept_texts, before, removed = [], [], []
        found = batch.column("_found")
        for begin, _, data, offsets in blocks(batch.column(text_at)):
            raw = data.tobytes()
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                own = raw[a:b].split()
                gone = np.zeros(len(own) + 1, np.int32)
                for run in found[begin + i].as_py() or ():
                    bits = np.flatnonzero(run["mask"] >> np.arange(64) & 1) + run["first"]
                    np.add.at(gone, bits, 1)
                    np.add.at(gone, np.minimum(bits + size, len(own)), -1)
                drop = np.cumsum(gone[:-1]) > 0
                kept = [word for word, d in zip(own, drop.tolist(), strict=True) if not d] if drop.any() else own
                kept_texts.append(b" ".join(kept).decode())
                before.append(len(own))
                removed.append(len(own) - len(kept))
        columns = {name: batch.column(name) for name in batch.schema.names if name != "_found"}
        columns |= {text_at: pa.array(kept_texts, pa.string()), "n_words": pa.array(before, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    text_at = text_col
    joined = join_by_row(rows, repeated.withColumnRenamed("found", "_found"), "left").drop(*ROW_KEY, "n_words", "n_removed")
    kept_columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema if f.name != "_found")
    return joined.mapInArrow(per_batch(remove), f"{kept_columns}, n_words long, n_removed long")


def passage_dedup_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words before removal, words removed, and a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
