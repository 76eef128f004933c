"""Language identification with one Bloom filter for all languages.

The filter is bit-sliced: each slot holds one bit per language, so one lookup
of an n-gram returns the set of all languages that contain it. Per text, the
hits of each language are counted, corrected for the filter's false positives,
and the language with the highest share wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.arrays import blocks, code_points, mix, per_batch, shingles
from recordflow.llm.rows import read_table

GRAM_CHARS = 4
HASHES = 3
SLOTS = 1 << 20  # fixed size of the filter, whatever the size of the corpus
MASK_BITS = 64  # languages that one mask holds; a slot has as many masks as needed

# Labelled texts to learn from, per language, at most; and how many of a
# language's texts must hold an n-gram for it to count as one of the language.
TRAIN_TEXTS = 2000
MIN_TEXTS = 2

UNKNOWN = "und"


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram hashes of lower-cased letters (runs of others: one blank), their texts, and letters per text."""
    points, at = code_points(data, offsets)
    kinds, inverse = np.unique(points, return_inverse=True)
    letter = np.array([chr(c).isalpha() for c in kinds.tolist()], bool)[inverse]
    # Each letter by itself, so that no text depends on its neighbours; marks that lower-casing adds are left out.
    points = np.array([ord(chr(c).lower()[0]) for c in kinds.tolist()], np.uint32)[inverse]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
    letters = np.bincount(owner[letter], minlength=len(offsets) - 1)
    values = np.where(letter, points, 32)
    first = np.zeros(len(points), bool)
    first[at[:-1][at[:-1] < len(points)]] = True
    kept = letter.copy()
    kept[1:] |= letter[:-1]  # the blank after each run of letters
    kept[first] = letter[first]
    values, owner = values[kept].astype(np.uint64), owner[kept]
    hashes = shingles(mix(values), GRAM_CHARS)
    inside = owner[: len(hashes)] == owner[GRAM_CHARS - 1 :] if len(hashes) else np.empty(0, bool)
    return hashes[inside], owner[: len(hashes)][inside], letters


def _slots(hashes: np.ndarray) -> list[np.ndarray]:
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return [((hashes + np.uint64(k) * step) % np.uint64(SLOTS)).astype(np.int64) for k in range(HASHES)]


def _bit(masks: np.ndarray, i: int) -> np.ndarray:
    """The bit of language ``i`` in each column of masks."""
    return (masks[i // MASK_BITS] >> np.uint64(i % MASK_BITS)) & np.uint64(1)


@dataclass(frozen=True)
class LanguageFilter:
    """``masks[i // 64, slot]`` has bit ``i % 64`` set if slot is set in the filter of ``languages[i]``."""

    languages: tuple[str, ...]
    masks: np.ndarray

    @cached_property
    def false_positives(self) -> np.ndarray:
        """Chance per language that an n-gram it doesn't contain seems contained."""
        return np.array([np.mean(_bit(self.masks, i)) for i in range(len(self.languages))]) ** HASHES

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Corrected share of each text's n-grams in each language; number of letters per text."""
        hashes, owner, letters = _grams(data, offsets)
        found = np.full((len(self.masks), len(hashes)), np.uint64(2**64 - 1))
        for slots in _slots(hashes):
            found &= self.masks[:, slots]
        n_texts = len(offsets) - 1
        total = np.maximum(1, np.bincount(owner, minlength=n_texts))
        wrong = self.false_positives
        shares = np.zeros((n_texts, len(self.languages)))
        for i in range(len(self.languages)):
            hits = np.bincount(owner, _bit(found, i).astype(float), minlength=n_texts)
            shares[:, i] = np.clip((hits / total - wrong[i]) / max(1e-9, 1 - wrong[i]), 0, 1)
        return shares, letters


def train_language_filter(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", train_texts: int = TRAIN_TEXTS) -> LanguageFilter:
    """Build the filter from rows with a text and a non-null language.

    Uses at most about ``train_texts`` texts per language, picked by a hash of
    the text. An n-gram belongs to a language if ``MIN_TEXTS`` of its texts
    hold it and its rate there is at least a tenth of the highest rate in any
    language, so stray quotations don't count. All languages are learnt; the
    filter takes 8 MB for each 64 of them.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sizes = {row.lang: row["count"] for row in usable.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageFilter((), np.zeros((0, SLOTS), np.uint64))
    million = 1_000_000
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, int(million * min(1, train_texts / sizes[lang])))])
    sample = usable.where(F.pmod(F.xxhash64("text"), F.lit(million)) < share[F.col("lang")])

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        langs = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
        parts = []
        for first, _, data, offsets in blocks(batch.column("text")):
            hashes, owner, _ = _grams(data, offsets)
            seen = np.unique(np.stack([owner.astype(np.uint64), hashes]), axis=1) if len(hashes) else np.empty((2, 0), np.uint64)
            parts.append(np.stack([langs[first + seen[0].astype(np.int64)].astype(np.uint64), seen[1]]))
        pairs, n = np.unique(np.concatenate(parts, axis=1), axis=1, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0].astype(np.int32)), pa.array(pairs[1].view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counts = sample.mapInArrow(per_batch(count), "lang int, gram long, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    texts = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (i, float(min(sizes[lang], train_texts)))])
    rated = counts.where(F.col("n") >= MIN_TEXTS).withColumn("rate", F.col("n") / texts[F.col("lang")])
    bits = rated.groupBy("gram").agg(F.collect_list(F.struct("lang", "rate")).alias("found"), F.max("rate").alias("top"))
    bit = F.transform(F.filter("found", lambda x: x["rate"] * 10 >= F.col("top")), lambda x: x["lang"])
    known = bits.select("gram", F.explode(bit).alias("lang"))

    def fill(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams, langs = batch.column("gram").to_numpy(zero_copy_only=False).view(np.uint64), batch.column("lang").to_numpy(zero_copy_only=False)
        slots = np.unique(np.concatenate([s * len(languages) + langs for s in _slots(grams)]))
        return pa.RecordBatch.from_arrays([pa.array(slots)], ["slot"])

    # For each 64 languages, at most SLOTS rows of one mask reach the driver: 16 MB.
    set_bits = known.mapInArrow(per_batch(fill), "slot long").distinct()
    slot, lang = F.floor(F.col("slot") / len(languages)).cast("int"), (F.col("slot") % len(languages)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), lang % MASK_BITS)
    table = set_bits.groupBy(slot.alias("at"), F.floor(lang / MASK_BITS).cast("int").alias("part")).agg(F.bit_or(mask).alias("mask")).toArrow()
    masks = np.zeros((-(-len(languages) // MASK_BITS), SLOTS), np.uint64)
    masks[table.column("part").to_numpy(), table.column("at").to_numpy()] = table.column("mask").to_numpy().view(np.uint64)
    return LanguageFilter(languages, masks)


def identify_language(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (``id_col``, lang_pred, score) for every row.

    ``score`` is the winner's share of the sum of all languages' shares, 0 to
    1. Ties go to the first language in alphabetical order. A text that is
    null or has no letter, or a model without languages, gives 'und' with
    score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = shared.value
        names, scores = [], []
        for _, _, data, offsets in blocks(batch.column("text")):
            if not known.languages:
                names += [UNKNOWN] * (len(offsets) - 1)
                scores += [0.0] * (len(offsets) - 1)
                continue
            shares, letters = known.shares(data, offsets)
            best, total = shares.argmax(axis=1), shares.sum(axis=1)
            top = shares[np.arange(len(best)), best] / np.where(total > 0, total, 1)
            names += [known.languages[b] if n else UNKNOWN for b, n in zip(best.tolist(), letters.tolist(), strict=True)]
            scores += np.where(letters > 0, top, 0.0).tolist()
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(per_batch(predict), f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_language_filter(docs.where(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
