"""Line, passage and near-duplicate removal against brute force on small made-up texts."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from conftest_texts import prose

import corpus_pipeline
from recordflow.llm import substrings
from recordflow.llm.lines import drop_repeated_lines
from recordflow.llm.substrings import drop_repeated_passages

SPACES = " \t\n\x0b\f\r"
ODD = [(None, None), (None, ""), (90, " \n\t "), (91, "\x0b"), (92, "é\u00a0ü"), (93, "x" * 5000)]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_lines_stay_only_in_the_latest_of_three_documents(make_docs):
    shared = "This line is found in several documents"
    rows = [(i, f"own line {i}\n {shared.upper() if i == 2 else shared}\t\nshort") for i in range(5)]
    rows += [(7, "only two documents hold this line"), (8, "only two documents hold this line"), *ODD]
    result = {r.doc_id: r for r in drop_repeated_lines(make_docs(rows)).collect() if r.doc_id is not None}
    for i in range(4):
        assert (result[i].text, result[i].n_lines, result[i].n_dropped) == (f"own line {i}\nshort", 3, 1)
    assert result[4].text == rows[4][1]
    assert result[7].n_dropped == result[8].n_dropped == 0
    assert result[90].text == " \n\t "


def test_hot_lines_and_long_texts_are_treated_like_others(make_docs, monkeypatch):
    monkeypatch.setattr("recordflow.llm.lines.HOT_LEAST", 3)
    common = "the line that nearly every document holds"
    rows = [(i, "\n".join([common, prose(i, 8)] * 70)) for i in range(8)]
    result = {r.doc_id: r for r in drop_repeated_lines(make_docs(rows)).collect()}
    assert [result[i].n_dropped for i in range(8)] == [70] * 7 + [0]
    assert result[0].text == "\n".join([prose(0, 8)] * 70)


def brute_passages(rows, size):
    texts = [words_of(text) for _, text in rows]
    seen = Counter(tuple(w[i : i + size]) for w in texts for i in range(len(w) - size + 1))
    kept = []
    for w in texts:
        drop = {i + k for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for k in range(size)}
        kept.append((len(w), len(drop), " ".join(x for i, x in enumerate(w) if i not in drop)))
    return sorted(kept)


@pytest.mark.parametrize("frequent", [20, 1])
@pytest.mark.parametrize("size", [35, 100])
def test_repeated_passages_match_brute_force(make_docs, monkeypatch, frequent, size):
    monkeypatch.setattr(substrings, "FREQUENT_LEAST", frequent)
    passage = prose(1000, 60 if size == 35 else 230)
    rows = [(i, f"{prose(i, 30 + i)} {passage if i % 3 else ''} {prose(i + 50, 20)}") for i in range(12)]
    rows += [(20, rows[3][1]), (20, rows[3][1]), (21, "ha " * 90), (22, prose(77, 35)), (23, prose(77, 34)), *ODD]
    result = drop_repeated_passages(make_docs(rows), size=size).select("n_words", "n_removed", "text").collect()
    assert sorted(map(tuple, result)) == brute_passages(rows, size)


def test_a_frequent_phrase_does_not_fill_a_bucket(make_docs, monkeypatch):
    compare, largest = substrings._compare_in_buckets, []

    def spy(runs, size):
        largest.append(runs.select("bucket", "packed").distinct().groupBy("bucket").count().agg({"count": "max"}).first()[0])
        return compare(runs, size)

    monkeypatch.setattr(substrings, "_compare_in_buckets", spy)
    # All texts hold a phrase of 20 words among their own, and a passage of 50.
    rows = [(i, f"{prose(i, 40)} {prose(999, 20)} {prose(i + 100, 40)} {prose(1000, 50)} {prose(2000 + i % 20, 40)}") for i in range(60)]
    result = drop_repeated_passages(make_docs(rows)).select("n_words", "n_removed", "text").collect()
    assert sorted(map(tuple, result)) == brute_passages(rows, 35)
    assert largest[0] <= 5


def twin_words(n):
    """Two words of letters a and b whose sums of powers are equal modulo 2^64, for any base."""
    word = "a"
    while len(word) < n:
        word += word.translate(str.maketrans("ab", "ba"))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_windows_with_equal_hashes_are_compared_by_their_words(monkeypatch):
    monkeypatch.setattr(substrings, "shingles", lambda hashes, n: hashes[: max(0, len(hashes) - n + 1)] * np.uint64(0))
    packed = [b"a b c", b"b c d e", b"a b x", b"q r"]
    masks = substrings.repeated_windows(packed, np.array([1, 1, 1, 1]), np.array([5, 5, 5, 6]), 2)
    assert masks.tolist() == [0b11, 0b001, 0b01, 0]


def brute_groups(rows, size, percent):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    sets = []
    for _, text in rows:
        w = words_of((text or "").translate(lower))
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = defaultdict(lambda: 1 << 60)
    for g, (i, _) in zip(group, rows, strict=True):
        smallest[g] = min(smallest[g], i)
    return sorted((i, len(s), smallest[g]) for g, (i, _), s in zip(group, rows, sets, strict=True))


def test_one_of_repeated_rows_leaves_the_pipeline_stages(spark, make_docs):
    # Two rows that are the same, two copies without an id, and one id with two texts of which one is a copy.
    rows = [(1, prose(1, 80)), (1, prose(1, 80)), (None, prose(2, 80)), (None, prose(2, 80)), (3, prose(1, 80)), (3, prose(3, 80)), (4, ""), (None, None)]
    docs = make_docs(rows).selectExpr("doc_id", "text", "lang", "'web' AS source", "0L AS n_chars")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    expected = Counter([(1, prose(1, 80)), (None, prose(2, 80)), (3, prose(3, 80))])
    assert Counter((r.doc_id, r.text) for r in kept.collect() if r.text) == expected
    left = corpus_pipeline.drop_common_passages(spark, kept, "")
    assert Counter((r.doc_id, r.text) for r in left.collect()) == expected
