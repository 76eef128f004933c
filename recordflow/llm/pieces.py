"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

Merges are applied from an agenda, best first. Each candidate merge is skipped
with a fixed probability, decided by a hash of the seed, the row, the word's
position in its text and the number of the step. So a word's segmentation varies
from place to place, but one seed always gives the same pieces, on any machine
and after any retry, and all decode to the same text. A segmentation depends only on
the word and the steps skipped, so those that repeat, with few skipped steps, are
cached.
"""

from __future__ import annotations

import heapq
import os
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.arrays import mix, per_batch
from recordflow.llm.rows import ROW_HASH, read_table

DROPOUT = 0.1
BLANK = "▁"

# Segmentations held at once, and skipped steps that a held one may have.
CACHED = 600_000
CACHED_SKIPS = 2

# Words above this length keep their agenda in a heap.
LONG_WORD = 400

# Blanks start a word or stand in runs; no piece crosses from a word to a blank.
# MARK stands for a blank character of the text itself; it is no valid character.
MARK = "\udfff"
WORDS = regex.compile(rf"{MARK}|{BLANK}*[^{BLANK}{MARK}\n]+|{BLANK}+|\n+")

NEVER = np.int64(1 << 40)
GONE = -1
GROUP_CELLS = 1 << 19
GROUP_CHARS = 1 << 21

# Tells for some words, by index, whether each skips the merge of a step.
Skips = Callable[[np.ndarray, int], np.ndarray]


def _skips(keys: np.ndarray, step: int | np.ndarray, dropout: float) -> np.ndarray:
    """Whether the merge of this step (one for all, or one each) is skipped, for words with these keys."""
    drawn = mix(keys ^ mix(np.atleast_1d(step).astype(np.uint64) + np.uint64(1)))
    return (drawn >> np.uint64(32)).astype(np.float64) < dropout * 2**32


class PieceEncoder:
    """A byte-pair SentencePiece model with byte fallback, read from its file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(pieces) if model.is_byte(i)}
        ordinary = [i for i in range(len(pieces)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {pieces[i]: i for i in ordinary}
        # Every way to make a piece of two others: (left, right) as one key, and the piece by its rank.
        ranks = {i: rank for rank, i in enumerate(sorted(ordinary, key=lambda i: (-model.get_score(i), i)))}
        self.by_rank = np.array([*ranks, 0], np.int64)
        self.merges = {
            self.ids[p[:k]] << 32 | self.ids[p[k:]]: ranks[i]
            for p, i in self.ids.items()
            for k in range(1, len(p))
            if p[:k] in self.ids and p[k:] in self.ids
        }
        self.pairs = np.array(sorted(self.merges), np.int64)
        self.pair_ranks = np.array([self.merges[key] for key in self.pairs.tolist()], np.int64)
        # Each character's piece, or a negative number that tells the character.
        self.characters = -np.arange(0x110000, dtype=np.int64) - 2
        single = [p for p in self.ids if len(p) == 1]
        self.characters[list(map(ord, single))] = [self.ids[p] for p in single]
        self.surface = [b""] * len(pieces)
        for i in ordinary:
            self.surface[i] = pieces[i].replace(BLANK, " ").encode()
        for value, i in self.bytes.items():
            self.surface[i] = bytes([value])
        self._forget()

    def _forget(self) -> None:
        """Empty the cache.

        Words and words with skipped steps have numbers: ``known`` by word,
        ``skipping`` by the number without the last skipped step and that step.
        By number: the pieces, the steps taken and the skipped ones.
        """
        self.known: dict[str, int] = {MARK: 0}
        self.skipping: dict[tuple[int, int], int] = {}
        self.pieces = [np.array([self.bytes[b] for b in BLANK.encode()], "<u4").tobytes()]
        self.steps, self.skipped = np.zeros(1, np.int64), np.full((1, CACHED_SKIPS), -1)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that two neighbours make, or NEVER."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], NEVER)

    def _segment(self, words: list[str], skips: Skips) -> tuple[list[bytes], np.ndarray]:
        """Piece ids of words of similar length, and steps taken; each step applies or skips every word's best merge."""
        n, size = len(words), max(map(len, words))
        points = np.array(words, f"U{size + 1}").view(np.uint32).reshape(n, size + 1)
        chars = self.characters[points]
        chars[np.arange(size + 1) >= np.array(list(map(len, words)))[:, None]] = GONE
        after = np.tile(np.arange(1, size + 2), (n, 1))
        before = np.tile(np.arange(-1, size), (n, 1))
        agenda = np.full((n, size + 1), NEVER)
        agenda[:, :-1] = self._ranks(chars[:, :-1], chars[:, 1:])
        rows, steps, step = np.arange(n), np.zeros(n, np.int64), 0
        while len(rows):
            at = agenda[rows].argmin(axis=1)
            rank = agenda[rows, at]
            rows, at, rank = (x[rank < NEVER] for x in (rows, at, rank))
            steps[rows] += 1
            skipped = skips(rows, step)
            agenda[rows[skipped], at[skipped]] = NEVER
            r, i, rank = rows[~skipped], at[~skipped], rank[~skipped]
            j = after[r, i]
            k = after[r, j]
            chars[r, i], chars[r, j], agenda[r, j], after[r, i] = self.by_rank[rank], GONE, NEVER, k
            agenda[r, i] = NEVER
            more = k <= size
            before[r[more], k[more]] = i[more]
            agenda[r[more], i[more]] = self._ranks(chars[r[more], i[more]], chars[r[more], k[more]])
            h = before[r, i]
            r, i, h = r[h >= 0], i[h >= 0], h[h >= 0]
            agenda[r, h] = self._ranks(chars[r, h], chars[r, i])
            step += 1
        left = chars >= 0
        data, ends = chars[left].astype("<u4").tobytes(), (4 * np.cumsum(left.sum(axis=1))).tolist()
        pieces = [data[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        for i in np.flatnonzero((chars < GONE).any(axis=1)).tolist():
            pieces[i] = self._written(chars[i])
        return pieces, steps

    def _written(self, chars: np.ndarray) -> bytes:
        """Piece ids of a segmented word; characters that are no piece are written as bytes."""
        ids = [x for c in chars[chars != GONE].tolist() for x in ([c] if c >= 0 else [self.bytes[b] for b in chr(-c - 2).encode()])]
        return np.array(ids, "<u4").tobytes()

    def _segment_long(self, word: str, skips: Callable[[int], bool]) -> tuple[bytes, int]:
        """Piece ids of one word, and steps taken, in time that hardly grows faster than its length."""
        chars = self.characters[np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32)]
        ranks = [*self._ranks(chars[:-1], chars[1:]).tolist(), int(NEVER)]
        chars, size, step = chars.tolist(), len(chars), 0
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(rank, at) for at, rank in enumerate(ranks) if rank < NEVER]
        heapq.heapify(agenda)
        merges = self.merges
        while agenda:
            rank, i = heapq.heappop(agenda)
            if ranks[i] != rank:  # a neighbour has changed since
                continue
            ranks[i], step = int(NEVER), step + 1
            if skips(step - 1):
                continue
            j = after[i]
            k, h = after[j], before[i]
            chars[i], chars[j], ranks[j], after[i] = int(self.by_rank[rank]), GONE, int(NEVER), k
            if k < size:
                before[k] = i
            for left, right in ((i, k), (h, i)):
                if left >= 0 and right < size:
                    ranks[left] = merges.get(chars[left] << 32 | chars[right], int(NEVER)) if min(chars[left], chars[right]) >= 0 else int(NEVER)
                    if ranks[left] < NEVER:
                        heapq.heappush(agenda, (ranks[left], left))
        return self._written(np.array(chars)), step

    def _segment_all(self, words: list[str], skips: Skips) -> tuple[list[bytes], np.ndarray]:
        """Piece ids of any words, and steps taken."""
        pieces, steps = [b""] * len(words), np.zeros(len(words), np.int64)
        lengths = np.array(list(map(len, words)), np.int64)
        for i in np.flatnonzero(lengths > LONG_WORD).tolist():
            pieces[i], steps[i] = self._segment_long(words[i], lambda step, i=i: bool(skips(np.array([i]), step)[0]))
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] <= LONG_WORD]
        ordered, first = lengths[order], 0
        while first < len(order):  # at most twice as long as the shortest, and of a bounded size together
            limit = 2 * int(ordered[first]) + 4
            end = min(int(np.searchsorted(ordered, limit, side="right")), first + max(1, GROUP_CELLS // limit))
            part = order[first:end]
            found, steps[part] = self._segment([words[i] for i in part.tolist()], lambda rows, step, part=part: skips(part[rows], step))
            for i, ids in zip(part.tolist(), found, strict=True):
                pieces[i] = ids
            first = end
        return pieces, steps

    def _learn(self, words: list[str], skipped: np.ndarray) -> range:
        """Cache the words' segmentations with these skipped steps (-1: none); returns their numbers."""
        pieces, steps = self._segment_all(words, lambda rows, step: (skipped[rows] == step).any(axis=1))
        numbers = range(len(self.pieces), len(self.pieces) + len(words))
        self.pieces += pieces
        self.steps, self.skipped = np.concatenate([self.steps, steps]), np.concatenate([self.skipped, skipped])
        return numbers

    def _vary(self, every: list[str], which: np.ndarray, drawn: np.ndarray, dropout: float) -> list[bytes]:
        """Piece ids of words, given their numbers (-1: not cached) and the keys that decide what each skips."""
        which, step = which.copy(), np.zeros(len(every), np.int64)
        left, direct = np.flatnonzero((which >= 0) & (self.steps[which] > 0)), [np.flatnonzero(which < 0)]
        for depth in range(CACHED_SKIPS + 1):
            # Go on to the next skipped step of each word; words without a further one are done.
            stopped = [left[:0]]
            while len(left):
                skipped = _skips(drawn[left], step[left], dropout)
                stopped.append(left[skipped])
                left = left[~skipped]
                step[left] += 1
                left = left[self.steps[which[left]] > step[left]]
            left = np.concatenate(stopped)
            if depth == CACHED_SKIPS:
                break
            kinds, first, back, times = np.unique(which[left] << 32 | step[left], return_index=True, return_inverse=True, return_counts=True)
            keys = list(zip((kinds >> 32).tolist(), (kinds & 0xFFFFFFFF).tolist(), strict=True))
            new = [i for i in np.flatnonzero(times > 1).tolist() if keys[i] not in self.skipping]
            at = left[first[new]]
            skipped = self.skipped[which[at]]
            skipped[:, depth] = step[at]
            self.skipping.update(zip([keys[i] for i in new], self._learn([every[i] for i in at.tolist()], skipped), strict=True))
            found = np.array([self.skipping.get(key, -1) for key in keys], np.int64)[back]
            direct.append(left[found < 0])
            left, found = left[found >= 0], found[found >= 0]
            which[left] = found
            step[left] += 1
            left = left[self.steps[found] > step[left]]
        at = np.concatenate([*direct, left])
        pieces, keys = [self.pieces[i] for i in which.tolist()], drawn[at]
        others, _ = self._segment_all([every[i] for i in at.tolist()], lambda rows, step: _skips(keys[rows], step, dropout))
        for i, ids in zip(at.tolist(), others, strict=True):
            pieces[i] = ids
        return pieces

    def encode(self, texts: list[str], seed: int = 0, dropout: float = DROPOUT, keys: np.ndarray | None = None) -> list[np.ndarray]:
        """Piece ids of texts; without dropout these are the model's own. An empty text has none.

        ``keys`` are 64-bit numbers that tell the texts' rows apart (their
        places in the list, if left out). A blank character of the text itself
        is written as bytes, to tell it from a space.
        """
        if len(self.pieces) > CACHED:
            self._forget()
        found = [WORDS.findall(BLANK + text.replace(BLANK, MARK).replace(" ", BLANK)) if text else [] for text in texts]
        every = [w for words in found for w in words]
        new = [w for w, times in Counter(every).items() if (times > 1 or not dropout) and w not in self.known]
        self.known.update(zip(new, self._learn(new, np.full((len(new), CACHED_SKIPS), -1)), strict=True))
        which = np.array([self.known.get(w, -1) for w in every], np.int64)
        sizes = np.array(list(map(len, found)), np.int64)
        ends = np.cumsum(sizes)
        if dropout:
            rows = np.arange(len(texts), dtype=np.uint64) if keys is None else keys
            rows = mix(rows ^ mix(np.full(len(texts), seed % 2**64, np.uint64) + np.uint64(1)))
            places = np.arange(len(every)) - np.repeat(ends - sizes, sizes)
            pieces = self._vary(every, which, mix(np.repeat(rows, sizes) + places.astype(np.uint64)), dropout)
        else:
            pieces = [self.pieces[i] for i in which.tolist()]
        return [np.frombuffer(b"".join(pieces[b - n : b]), "<u4") for n, b in zip(sizes.tolist(), ends.tolist(), strict=True)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, exactly."""
        surface = self.surface
        return b"".join([surface[i] for i in ids.tolist()])[1:].decode()


_encoders: dict[str, PieceEncoder] = {}


def _encoder(model_file: str) -> PieceEncoder:
    return _encoders.get(model_file) or _encoders.setdefault(model_file, PieceEncoder(model_file))


def encode_pieces(
    docs: DataFrame, model_file: str, text_col: str = "text", seed: int = 0, dropout: float = DROPOUT, id_col: str = "doc_id"
) -> DataFrame:
    """Add ``pieces``, the piece ids of each text (null or empty text: an empty array).

    ``seed`` picks the segmentation, such as one per training epoch. Within one
    seed, a word that repeats is segmented anew at each place; only rows with
    the same ``id_col`` and text get the same pieces. ``dropout`` is the
    probability to skip a merge, 0 for the model's own segmentation. All rows
    and other columns stay; a column named ``pieces`` is replaced.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = _encoder(model_file)
        keys = batch.column(ROW_HASH).to_numpy().view(np.uint64)
        ids, held, chars = [], [], 0
        for text in batch.column(text_col):
            held.append(text.as_py() or "")
            chars += len(held[-1])
            if chars > GROUP_CHARS:
                ids += encoder.encode(held, seed, dropout, keys[len(ids) : len(ids) + len(held)])
                held, chars = [], 0
        ids += encoder.encode(held, seed, dropout, keys[len(ids) :])
        ends = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
        column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
        names = [n for n in batch.schema.names if n != ROW_HASH]
        return pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], column], [*names, "pieces"])

    rows = docs.drop("pieces")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    rows = rows.withColumn(ROW_HASH, F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))))
    return rows.mapInArrow(per_batch(work), f"{schema}, pieces array<int>")


def decode_pieces(encoded: DataFrame, model_file: str, pieces_col: str = "pieces", text_col: str = "text") -> DataFrame:
    """Replace the piece ids by the text they stand for, in ``text_col`` (null ids: '')."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = _encoder(model_file)
        texts = [encoder.decode(x.values.to_numpy()) if x.is_valid else "" for x in batch.column(pieces_col)]
        names = [n for n in batch.schema.names if n != pieces_col]
        return pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(texts, pa.string())], [*names, text_col])

    rows = encoded.drop(text_col)
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name != pieces_col)
    return rows.mapInArrow(per_batch(work), f"{schema}`{text_col}` string")


def piece_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, seed: int = 0) -> DataFrame:
    """Encode every document with merge-dropout and decode it again: number and digest of its pieces, digest of the result."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = encode_pieces(docs.withColumn("text_sha256", F.sha2("text", 256)), model_file, seed=seed)
    counted = encoded.drop("text").withColumns({"n_pieces": F.size("pieces").cast("long"), "pieces_hash": F.xxhash64("pieces")})
    decoded = decode_pieces(counted, model_file).withColumn("decoded_sha256", F.sha2("text", 256))
    return decoded.select("doc_id", "n_pieces", "pieces_hash", "text_sha256", "decoded_sha256")
