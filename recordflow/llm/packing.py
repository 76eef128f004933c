"""Packing of tokenised documents into training sequences of a fixed length.

Documents are cut into pieces of a full sequence and one shorter rest each.
Only the number of rests of each length matters for filling sequences, so a
table of at most one count per length decides: for the longest rest left, a
subset-sum over bitsets finds the other lengths that fill its sequence best,
and the same combination is used as often as its lengths last.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.arrays import blocks, per_batch, words
from recordflow.llm.rows import ROW_HASH, ROW_ID, ROW_KEY, cut, keyed, read_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
CACHED_WORDS = 400_000


def _byte_letters() -> dict[int, int]:
    """The letters by which byte-level vocabularies write bytes: visible Latin-1 characters stand for themselves."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words, as most words are repeated.

    No token of the vocabulary spans white space, and capitals are encoded
    like small letters, so this gives the ids of the whole text.
    """

    LETTERS = _byte_letters()
    LOWER = np.array([b + 32 if 65 <= b < 91 else b for b in range(256)], np.uint8)

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        body = text.rstrip(string.punctuation)
        mark = text[len(body) :]
        if text.isascii() and body.isalpha():
            units = (body, mark) if mark else (body,)
        elif body.isalpha() and max(text) < "\u0250" and text == text.lower():
            units = [unit.encode().decode("latin-1").translate(self.LETTERS) for unit in (body, mark) if unit]
        else:
            return self._whole(text)
        return array("I", [token.id for unit in units for token in self.model.tokenize(unit)]).tobytes()

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Token ids of each text of a block."""
        lower = self.LOWER[data]
        starts, ends, texts = words(lower, offsets)
        sizes = ends - starts
        inside = np.zeros(len(data) + 1, np.int8)
        inside[starts] = 1
        inside[ends] -= 1
        packed = lower[np.cumsum(inside[:-1]).astype(bool)] if len(starts) else lower[:0]
        bounds = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
        column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(packed)])
        coded = column.dictionary_encode()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        known, found = self.known, []
        for word in coded.dictionary.to_pylist():
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self._word(word)
            found.append(ids)
        flat = np.frombuffer(b"".join(found), "<u4")
        counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
        first, which = np.cumsum(counts) - counts, coded.indices.to_numpy()
        lengths = counts[which]
        place = np.concatenate(([0], np.cumsum(lengths)))
        ids = flat[np.arange(place[-1]) + np.repeat(first[which] - place[:-1], lengths)]
        result = [ids[a:b] for a, b in zip(place[texts[:-1]].tolist(), place[texts[1:]].tolist(), strict=True)]
        if b"<|" in data.tobytes():  # may spell a special token, which the tokenizer finds before anything else
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                if b"<|" in (text := data[a:b].tobytes()):
                    result[i] = np.frombuffer(self._whole(text.decode()), "<u4")
        return result


_encoders: dict[str, WordEncoder] = {}


def encode_texts(texts: pa.Array, tokenizer_file: str) -> Iterator[np.ndarray]:
    """Token ids of each text (null: none)."""
    encoder = _encoders.get(tokenizer_file) or _encoders.setdefault(tokenizer_file, WordEncoder(tokenizer_file))
    for _, _, data, offsets in blocks(texts):
        yield from encoder.encode(data, offsets)


def _pieces(rows: DataFrame, tokenizer_file: str, capacity: int, with_ids: bool) -> DataFrame:
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        source, columns = [], []
        for i, ids in enumerate(encode_texts(batch.column("text"), tokenizer_file)):
            ids = np.append(ids, np.uint32(END_OF_TEXT)).astype("<u4")
            for start in range(0, len(ids), capacity):
                piece = ids[start : start + capacity].tobytes()
                source.append(i)
                columns.append((start, len(piece) // 4, zlib.crc32(piece), len(ids), piece if with_ids else None))
        names = ["start", "length", "ids_crc32", "doc_tokens", "ids"]
        arrays = [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*columns, strict=True), strict=True)]
        keys = [batch.column(k).take(pa.array(source)) for k in ROW_KEY]
        return pa.RecordBatch.from_arrays([*keys, *arrays], [*ROW_KEY, *names])

    kind = rows.schema[ROW_ID].dataType.simpleString()
    schema = f"{ROW_ID} {kind}, {ROW_HASH} long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
    return rows.mapInArrow(per_batch(work), schema)


def best_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, with the longest in it, that leaves the least padding.

    ``counts`` says how many pieces of each length there are. Bit ``s`` of a
    bitset is set if some choice sums to ``s``. A sequence whose length is a
    power of two needs no padding.
    """
    longest = max(counts)
    reach, steps = 1 << longest, []
    full, mask = 1 << capacity, (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length] - (length == longest), (capacity - longest) // length)):
            wider = (reach | reach << length) & mask
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
            if reach & full:
                break
        if reach & full:
            break
    exact = [1 << k for k in range(capacity.bit_length()) if reach >> (1 << k) & 1 and 1 << k <= capacity]
    total = capacity if reach & full else max(exact, default=reach.bit_length() - 1)
    chosen = {longest: 1}
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces go: rows (length, first rank, first sequence, pieces per sequence, offset).

    The pieces of one length are numbered from 0; those from ``first rank`` on
    fill consecutive sequences, so many in each, from the given offset.
    """
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    plan, sequence = [], 0
    while left:
        chosen = best_fill(left, capacity)
        times, offset = min(left[length] // n for length, n in chosen.items()), 0
        for length, n in chosen.items():
            plan.append((length, used[length], sequence, n, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def _number_within_length(pieces: DataFrame) -> DataFrame:
    """Add ``rank``, counting the pieces of each length from 0, without bringing a length to one task."""
    shares = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = pieces.withColumn("share", F.pmod(F.xxhash64(*ROW_KEY, "start"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = spread.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("length", "share").orderBy(*ROW_KEY, "start"))
    return spread.withColumn("place", place).join(sizes, ["length", "share"]).withColumn("rank", F.col("before") + F.col("place") - 1)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise documents and place every token in a sequence of at most ``capacity`` tokens.

    Returns one row per piece: ``id_col``, ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` (little-endian 32-bit token ids;
    left out unless ``with_ids``). Each document ends with id 1, so a null or
    empty text is one piece of one token. Repeated rows are packed each.
    """
    rows = keyed(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    pieces = cut(_pieces(rows.select(*ROW_KEY, "text"), tokenizer_file, capacity, with_ids))
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}  # one row per length
    plan = plan_sequences(counts, capacity)
    starts = plan[:, 0] << 48 | plan[:, 1]

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
        _, first, sequence, each, offset = plan[np.searchsorted(starts, length << 48 | rank, side="right") - 1].T
        found = {"sequence_id": sequence + (rank - first) // each, "offset": offset + (rank - first) % each * length}
        names = [name for name in batch.schema.names if name != "rank"]
        return pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], *map(pa.array, found.values())], [*names, *found])

    columns = [ROW_ID, "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]
    numbered = _number_within_length(pieces if with_ids else pieces.drop("ids")).select(*columns, "rank")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in numbered.schema if f.name != "rank")
    placed = numbered.mapInArrow(per_batch(place), f"{schema}, sequence_id long, offset long")
    return placed.withColumnRenamed(ROW_ID, id_col)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences; ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file, with_ids=False)
