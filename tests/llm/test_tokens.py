"""Packing, piece encoding and fingerprints: exact round trips on small made-up texts."""

import os
import zlib
from collections import defaultdict

import numpy as np
from conftest_texts import prose
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from recordflow.llm import fingerprints as fp
from recordflow.llm import pieces as segmenting
from recordflow.llm.arrays import mix
from recordflow.llm.packing import best_fill, pack_documents
from recordflow.llm.pieces import PieceEncoder, decode_pieces, encode_pieces

ODD = [None, "", " \n\t", "It's <|endoftext|> 1a !!'s", "É a\u0301 ΑΣ İ ½", "漢字 \x1c\x00", "x" * 9000, "a▁b ▁", "  two  blanks "]


def test_every_token_is_packed_once(make_docs, tokenizers):
    file = os.path.join(tokenizers, "word_bpe_49k.json")
    rows = [(i, text) for i, text in enumerate(ODD + [prose(i, 30 * i) for i in range(40)])]
    own = Tokenizer.from_file(file)
    expected = {i: [*own.encode(text or "", add_special_tokens=False).ids, 1] for i, text in rows}
    found, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(make_docs(rows), file, capacity=256).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.length, r.ids_crc32, r.doc_tokens) == (len(ids), zlib.crc32(r.ids), len(expected[r.doc_id]))
        found[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: [x for _, ids in sorted(parts) for x in ids] for i, parts in found.items()} == expected
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    assert pack_documents(make_docs([(1, "x")]).where("false"), file).count() == 0


def test_fill_uses_only_what_is_there():
    counts = {70: 1, 40: 2, 25: 1, 10: 3}
    chosen = best_fill(counts, 100)
    assert chosen[70] == 1 and sum(k * n for k, n in chosen.items()) == 100
    assert all(n <= counts[k] for k, n in chosen.items())


def test_pieces_decode_to_the_same_text_for_any_seed(make_docs, tokenizers):
    file = os.path.join(tokenizers, "piece_bpe_32k.model")
    docs = make_docs([(i, text) for i, text in enumerate([*ODD, prose(1, 200)])])
    versions = set()
    for seed in (1, 2):
        encoded = encode_pieces(docs, file, seed=seed, dropout=0.3)
        assert encoded.collect() == encode_pieces(docs, file, seed=seed, dropout=0.3).collect()
        versions.add(tuple(encoded.where("doc_id = 9").first().pieces))
        decoded = {r.doc_id: r.text for r in decode_pieces(encoded, file).collect()}
        assert decoded == {i: text or "" for i, text in enumerate([*ODD, prose(1, 200)])}
    assert len(versions) == 2


def test_a_word_is_segmented_anew_at_each_place(make_docs, tokenizers):
    file = os.path.join(tokenizers, "piece_bpe_32k.model")
    encoder = PieceEncoder(file)
    words = [tuple(x.tolist()) for x in encoder.encode(["understanding"] * 2000, 1, 0.1)]
    own = tuple(encoder.encode(["understanding"], 1, 0.0)[0].tolist())
    merges = int(encoder.steps[encoder.known["▁understanding"]])
    assert len(set(words)) > 5
    # After a skipped merge, others can still lead to the same pieces.
    assert 0.9**merges - 0.05 < words.count(own) / 2000 < 0.95
    rows = encode_pieces(make_docs([(i, "understanding " * 50) for i in (1, 2, 2)]), file, seed=1).collect()
    pieces = {(r.doc_id, tuple(r.pieces)) for r in rows}
    assert len(pieces) == 2 and len({p for _, p in pieces}) == 2
    assert all(len(p) > len(encoder.encode(["understanding " * 50], 1, 0.0)[0]) for _, p in pieces)


def merged_step_by_step(model, word, key, dropout):
    """Pieces of one word: each step takes the best pair left, and skips or merges it."""
    parts, tried, step = list(word), set(), 0  # a pair once skipped is out until one of its sides changes
    while True:
        pairs = [(i, model.piece_to_id(parts[i] + parts[i + 1])) for i in range(len(parts) - 1) if i not in tried]
        pairs = [(-model.get_score(piece), piece, i) for i, piece in pairs if piece != model.unk_id()]
        if not pairs:
            return [model.piece_to_id(part) for part in parts]
        at = min(pairs)[2]
        if segmenting._skips(np.array([key]), step, dropout)[0]:
            tried.add(at)
        else:
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            tried = {i if i < at else i - 1 for i in tried if i not in (at - 1, at, at + 1)}
        step += 1


def test_skipped_merges_match_a_step_by_step_version(tokenizers, monkeypatch):
    file = os.path.join(tokenizers, "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=file)
    text = ("understanding internationalisation of the word " * 40 + "once only").strip()
    words = ["▁" + word for word in text.split(" ")]
    keys = mix(mix(np.zeros(1, np.uint64) ^ mix(np.array([6], np.uint64))) + np.arange(len(words), dtype=np.uint64))
    expected = [x for word, key in zip(words, keys, strict=True) for x in merged_step_by_step(model, word, key, 0.3)]
    assert PieceEncoder(file).encode([text], 5, 0.3)[0].tolist() == expected
    monkeypatch.setattr(segmenting, "LONG_WORD", 3)
    assert PieceEncoder(file).encode([text], 5, 0.3)[0].tolist() == expected


def test_without_dropout_pieces_are_the_models_own(tokenizers):
    file = os.path.join(tokenizers, "piece_bpe_32k.model")
    texts = [text for text in [*ODD, prose(3, 300)] if text and "▁" not in text]
    own = SentencePieceProcessor(model_file=file)
    assert [x.tolist() for x in PieceEncoder(file).encode(texts, 0, 0.0)] == [own.encode(text) for text in texts]


def test_fingerprints_tell_copies_edits_and_others(make_docs):
    rows = [(i * 3, prose(i, 150)) for i in range(30)] + [(100, ""), (101, None), (102, "é")]
    texts = [text or "" for _, text in rows]
    found = sorted(fp.compare_with_edits(make_docs(rows)).collect())
    assert [r.doc_id for r in found] == [i for i, _ in rows]
    following = texts[1:] + texts[:1]
    assert [r.fingerprint for r in found] == fp.fingerprints(texts)
    assert [r.edited_fingerprint for r in found] == fp.fingerprints([fp.edit_tail(a, b) for a, b in zip(texts, following, strict=True)])
    assert all(r.near_edited > 0.3 > r.near_next for r in found[:29])
    assert fp.likeness("", "") == 1 and fp.likeness("", found[0].fingerprint) == 0
    assert fp.compare_with_edits(make_docs(rows).where("false")).count() == 0
