"""Toxicity scores from a subsequence string kernel.

A word resembles an insult if it holds many of the insult's letter
subsequences, each weighted down by the gaps it spans. So inserted characters
('id.iot') and spaced letters ('i d i o t') still match. The insults are
learnt: words typical of toxic texts become the landmarks of a Nyström
approximation, and a linear support vector machine is trained on sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.arrays import blocks, per_batch, word_hashes, words
from recordflow.llm.rows import read_table

# Subsequence length, and the weight of each further letter that one spans.
ORDER = 4
DECAY = 0.8

LANDMARKS = 32
LANDMARK_BYTES = (ORDER, 24)

# Labelled texts to learn from, per class, at most.
TRAIN_TEXTS = 10_000

# Windows of long words compared at once.
WINDOWS = 1 << 15

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BITS = np.array([1 << (b - 97 if 97 <= b < 123 else 26 + b % 38) for b in range(256)], np.uint64)
_BITS[[9, 10, 11, 12, 13, 32]] = 0
_STOP = np.zeros(256, bool)
_STOP[[10, 33, 46, 63]] = True  # new line and ! . ? end a sentence


def subsequence_kernel(pieces: np.ndarray, landmark: bytes) -> np.ndarray:
    """Gap-weighted count of common subsequences of ``ORDER`` bytes, for rows of zero-padded bytes."""
    n, size = len(pieces), len(landmark)
    target = np.frombuffer(landmark, np.uint8)
    prefix = np.zeros((ORDER, n, size + 1))  # weights of subsequences up to here, by length
    prefix[0] = 1
    total = np.zeros(n)
    for at in range(pieces.shape[1]):
        same = (pieces[:, at : at + 1] == target) * DECAY**2
        total += (same * prefix[ORDER - 1][:, :-1]).sum(axis=1)
        for length in range(ORDER - 1, 0, -1):
            new = same * prefix[length - 1][:, :-1]
            for j in range(1, size):
                new[:, j] += DECAY * new[:, j - 1]
            prefix[length] *= DECAY
            prefix[length][:, 1:] += new
    return total


def _lacks_few(letters: np.ndarray, landmark: bytes) -> np.ndarray:
    """Whether sets of letters lack at most a fifth of the landmark's."""
    wanted = np.bitwise_or.reduce(_BITS[np.frombuffer(landmark, np.uint8)])
    return np.bitwise_count(wanted & ~letters) <= len(landmark) // 5


def _windows(words_: list[bytes], landmark: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of twice the landmark's length that may resemble it: (word, zero-padded bytes), a bounded number at once.

    Only windows that begin with a letter of the landmark count; any other
    holds no more subsequences than the next one that does.
    """
    size = 2 * len(landmark)
    data = np.frombuffer(b"".join(words_) + bytes(size), np.uint8)
    ends = np.cumsum([len(word) for word in words_])
    begins = np.zeros(256, bool)
    begins[np.frombuffer(landmark, np.uint8)] = True
    at = np.flatnonzero(begins[data[: ends[-1]]])
    for first in range(0, len(at), WINDOWS):
        part = at[first : first + WINDOWS]
        owner = np.searchsorted(ends, part, side="right")
        places = part[:, None] + np.arange(size)
        pieces = np.where(places < ends[owner][:, None], data[places], 0).astype(np.uint8)
        fits = _lacks_few(np.bitwise_or.reduce(_BITS[pieces], axis=1), landmark)
        yield owner[fits], pieces[fits]


def resemblance(candidates: list[bytes], landmark: bytes) -> np.ndarray:
    """Kernel values of words with a landmark, as shares of the landmark's own value, at most 1.

    A word longer than twice the landmark resembles it as much as its most
    similar window of that length does: over more letters, many subsequences
    occur by chance.
    """
    size = 2 * len(landmark)
    own = subsequence_kernel(np.frombuffer(landmark, np.uint8)[None, :], landmark)[0]
    found = np.zeros(len(candidates))
    lengths = np.array([len(word) for word in candidates])
    short, long = np.flatnonzero(lengths <= size), np.flatnonzero(lengths > size)
    for first in range(0, len(short), WINDOWS):
        part = short[first : first + WINDOWS]
        whole = np.array([candidates[i] for i in part], dtype=f"S{size}")
        found[part] = subsequence_kernel(whole.view(np.uint8).reshape(len(whole), -1), landmark)
    if len(long):
        for owner, pieces in _windows([candidates[i] for i in long], landmark):
            np.maximum.at(found, long[owner], subsequence_kernel(pieces, landmark))
    return np.minimum(1.0, found / own)


def _spelled_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray) -> list[tuple[int, bytes]]:
    """Runs of words of one character each, joined: (index of the first word, joined word)."""
    single = np.concatenate(([False], ends - starts == 1, [False]))
    edges = np.flatnonzero(single[1:] != single[:-1])
    runs = []
    for first, end in zip(edges[::2], edges[1::2], strict=True):
        bounds = [first, *texts[(texts > first) & (texts < end)], end] if end - first >= ORDER else []
        runs += [(int(a), data[starts[a:b]].tobytes()) for a, b in zip(bounds, bounds[1:]) if b - a >= ORDER]
    return runs


def sentence_responses(data: np.ndarray, offsets: np.ndarray, landmarks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The sentences that resemble any landmark: their texts, and a row of resemblances for each.

    A sentence resembles a landmark as much as its most similar word does.
    Only words that lack at most a fifth of the landmark's letters count.
    """
    data = _LOWER[data]
    starts, ends, texts = words(data, offsets)
    if not len(starts):
        return np.empty(0, int), np.empty((0, len(landmarks)))
    letters = np.bitwise_or.reduceat(_BITS[data], starts)
    runs = _spelled_out(data, starts, ends, texts)
    sentence = np.cumsum(_STOP[data])[starts] + np.repeat(np.arange(len(offsets) - 1), np.diff(texts))
    owner = np.searchsorted(texts, np.arange(len(starts)), side="right") - 1
    at, which, value = [], [], []
    for k, landmark in enumerate(landmarks):
        near = np.flatnonzero(_lacks_few(letters, landmark) & (ends - starts >= ORDER))
        if len(near):
            _, one, back = np.unique(word_hashes(data, starts[near], ends[near]), return_index=True, return_inverse=True)
            found = resemblance([data[starts[i] : ends[i]].tobytes() for i in near[one]], landmark)[back]
            at.append(near[found > 0]), value.append(found[found > 0]), which.append(np.full(np.sum(found > 0), k))
        if runs:
            found = resemblance([word for _, word in runs], landmark)
            at.append(np.array([i for i, _ in runs])), value.append(found), which.append(np.full(len(runs), k))
    if not at:
        return np.empty(0, int), np.empty((0, len(landmarks)))
    at, which, value = np.concatenate(at), np.concatenate(which), np.concatenate(value)
    _, first, row = np.unique(sentence[at], return_index=True, return_inverse=True)
    rows = np.zeros((len(first), len(landmarks)))
    np.maximum.at(rows, (row, which), value)
    return owner[at[first]], rows


@dataclass(frozen=True)
class ToxicityModel:
    landmarks: list[bytes]
    weights: np.ndarray  # of the landmarks' resemblances
    bias: float
    slope: float  # of the logistic function that turns margins into scores
    offset: float

    def margins(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Highest margin of any sentence, per text."""
        best = np.full(len(offsets) - 1, self.bias)
        if self.landmarks:
            owner, rows = sentence_responses(data, offsets, self.landmarks)
            np.maximum.at(best, owner, rows @ self.weights + self.bias)
        return best

    def scores(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def _choose_landmarks(sample: DataFrame, toxic: int, clean: int, n: int) -> list[bytes]:
    """Beginnings of words whose presence tells toxic texts from clean ones best; none begins with another."""
    found = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{M}]+"))
    shortest, longest = LANDMARK_BYTES
    sizes = F.sequence(F.lit(shortest), F.least(F.char_length("word"), F.lit(longest)))
    words_ = sample.select("toxic", F.monotonically_increasing_id().alias("at"), F.explode(found).alias("word"))
    stems = words_.where(F.char_length("word") >= shortest).select(
        "toxic", "at", F.explode(F.transform(sizes, lambda size: F.substring("word", F.lit(1), size))).alias("stem")
    )
    counts = stems.distinct().groupBy("stem").agg(F.count_if("toxic").alias("a"), F.count_if(~F.col("toxic")).alias("b"))
    rate_a, rate_b = F.col("a") / max(1, toxic), F.col("b") / max(1, clean)
    gain = rate_a - 20 * rate_b
    fits = (F.col("a") >= max(3, toxic // 100)) & (gain > 0)
    gain = F.round(50 * F.log(gain))  # nearly equal gains count as equal: the longer stem wins
    top = counts.where(fits).orderBy(F.desc(gain), F.desc(F.char_length("stem")), "stem").limit(40 * n)
    chosen: list[str] = []
    for (stem,) in top.select("stem").collect():
        if len(chosen) < n and not any(stem.startswith(old) or old.startswith(stem) for old in chosen):
            chosen.append(stem)
    return [stem.encode() for stem in chosen]


def _fit_svm(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """Linear SVM with squared hinge loss and balanced classes, by Newton's method."""
    rows = np.hstack([x, np.ones((len(x), 1))])
    weight = np.where(y > 0, 0.5 / max(1, np.sum(y > 0)), 0.5 / max(1, np.sum(y < 0)))
    w = np.zeros(rows.shape[1])
    penalty = np.diag([ridge] * x.shape[1] + [1e-9])
    for _ in range(50):
        active = y * (rows @ w) < 1
        part = rows[active] * weight[active, None]
        new = np.linalg.solve(part.T @ rows[active] + penalty, part.T @ y[active])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return w[:-1], float(w[-1])


def _fit_logistic(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Platt scaling)."""
    positives, negatives = np.sum(y > 0), np.sum(y < 0)
    target = np.where(y > 0, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    rows, w = np.stack([margin, np.ones(len(margin))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 1e-6 * np.eye(2)
        w = w - np.clip(np.linalg.solve(curve, rows.T @ (p - target)), -5, 5)
    return float(max(w[0], 1e-3)), float(w[1])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    train_texts: int = TRAIN_TEXTS,
    landmarks: int = LANDMARKS,
) -> ToxicityModel:
    """Learn from documents with a label of 1 (toxic) or 0.

    At most about ``train_texts`` documents per class take part, picked by a
    hash of the id. Each gives one labelled sentence: the one that resembles
    the landmarks most. Null labels are left out; a document labelled twice
    counts as toxic if one label says so. Without toxic or without clean
    examples, every text scores 0 as there is nothing to tell apart.
    """
    spark = docs.sparkSession
    known = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("label_id")).agg((F.max(label_col) == 1).alias("toxic"))
    sizes = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    if not sizes.get(True) or not sizes.get(False):
        return ToxicityModel([], np.empty(0), -1.0, 1.0, -29.0)
    million = 1_000_000
    shares = {label: int(million * min(1, train_texts / n)) for label, n in sizes.items()}
    drawn = F.pmod(F.xxhash64("label_id"), F.lit(million)) < F.when(F.col("toxic"), shares[True]).otherwise(shares[False])
    texts = docs.select(F.col(id_col).alias("label_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # The drawn labels are few, so texts are picked where they lie.
    sample = texts.join(F.broadcast(known.where(drawn)), "label_id").select("text", "toxic").persist()
    counts = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    chosen = _choose_landmarks(sample, counts.get(True, 0), counts.get(False, 0), landmarks)
    if not chosen:
        sample.unpersist()
        return ToxicityModel([], np.empty(0), -1.0, 1.0, -29.0)

    def witness(batch: pa.RecordBatch) -> pa.RecordBatch:
        result = np.zeros((batch.num_rows, len(chosen)))
        for first, _, data, offsets in blocks(batch.column("text")):
            owner, rows = sentence_responses(data, offsets, chosen)
            for i in np.argsort(rows.sum(axis=1), kind="stable"):
                result[first + owner[i]] = rows[i]
        return pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(result.tolist(), pa.list_(pa.float64()))], ["toxic", "x"])

    table = sample.mapInArrow(per_batch(witness), "toxic boolean, x array<double>").toArrow()
    sample.unpersist()
    x, y = np.array(table.column("x").to_pylist()), np.where(table.column("toxic").to_numpy(), 1.0, -1.0)
    gram = np.stack([resemblance(chosen, landmark) for landmark in chosen], axis=1)
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    nystrom = vectors * (1 / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
    weights, bias = _fit_svm(x @ nystrom, y)
    weights = nystrom @ weights
    return ToxicityModel(chosen, weights, bias, *_fit_logistic(x @ weights + bias, y))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", keep_columns: bool = False) -> DataFrame:
    """Return (``id_col``, score) for every row: 0 to 1, higher for texts likelier to be toxic.

    With ``keep_columns``, all columns come back, and the score replaces any
    column of that name. A text scores as its worst sentence does. Null and empty texts score like
    texts without any resemblance to an insult.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    rows = docs.drop("score") if keep_columns else docs.select(*dict.fromkeys([id_col, text_col]))
    kept = [f for f in rows.schema if keep_columns or f.name == id_col]

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = [shared.value.margins(data, offsets) for _, _, data, offsets in blocks(batch.column(text_col))]
        scores = shared.value.scores(np.concatenate(parts))
        return pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], pa.array(scores)], [*[f.name for f in kept], "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.mapInArrow(per_batch(score), f"{schema}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out of training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train_toxicity_model(docs.where(~held_out), labels.where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
