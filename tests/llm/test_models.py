"""Learned filters on small made-up texts: held-out accuracy, proofs and odd rows."""

import math

import numpy as np
import pytest
from conftest_texts import prose
from pyspark.sql import functions as F

from recordflow.llm import quality, toxicity
from recordflow.llm.language import _grams, identify_language, train_language_filter
from recordflow.llm.urls import MAX_ORDER, judge_urls, score_urls, train_url_model

ODD = [(None, None), (900, None), (901, ""), (902, " \n"), (903, "12 !?"), (904, "word " * 4000)]

# Two made-up languages with different syllables.
NORTH, SOUTH = ("skra", "vind", "holt", "grim", "fjel"), ("lora", "mia", "sole", "tanu", "peca")


def speak(syllables, seed):
    return " ".join(syllables[(seed * 7 + i * i) % 5] + syllables[(seed + i * 3) % 5] for i in range(12))


def test_languages_of_unseen_texts(make_docs):
    train = make_docs([(i, speak((NORTH, SOUTH)[i % 2], i), ("no", "so")[i % 2]) for i in range(60)])
    model = train_language_filter(train)
    unseen = [(100 + i, speak((NORTH, SOUTH)[i % 2], 1000 + i)) for i in range(20)]
    result = {r.doc_id: r for r in identify_language(make_docs(unseen + ODD), model).collect()}
    assert all(result[i].lang_pred == ("no", "so")[i % 2] and 0.5 < result[i].score <= 1 for i, _ in unseen)
    assert [result[i].lang_pred for i in (900, 901, 902, 903)] == ["und"] * 4
    assert identify_language(make_docs(unseen), train_language_filter(train.where("false"))).first().lang_pred == "und"


def test_more_languages_than_one_mask_holds(make_docs):
    # Seventy made-up languages, each with ten letters of its own.
    texts = [(k, "".join(chr(0x4E00 + 10 * k + (i * i + i // 3) % 10) for i in range(60))) for k in range(70)]
    model = train_language_filter(make_docs([(3 * k + copy, text + "x" * copy, f"l{k:02}") for k, text in texts for copy in range(3)]))
    assert {r.doc_id: r.lang_pred for r in identify_language(make_docs(texts), model).collect()} == {k: f"l{k:02}" for k, _ in texts}


def test_a_language_does_not_depend_on_neighbours():
    def grams(*texts):
        data = [text.encode() for text in texts]
        hashes, owner, _ = _grams(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
        return hashes[owner == 0].tolist()

    assert grams("HELLO WORLD") == grams("HELLO WORLD", "\u0130stanbul") == grams("hello world")


def test_insults_are_learnt_and_found_with_gaps(spark, make_docs):
    # "blorkhead" and "snivelnit" are insults made up for this test.
    rows = [(i, f"{prose(i, 20)}. {'you blorkhead' if i % 4 == 0 else 'what a snivelnit' if i % 4 == 1 else 'what a day'}.") for i in range(120)]
    labels = spark.createDataFrame([(i, int(i % 4 < 2)) for i in range(120)] + [(5, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(make_docs(rows), labels)
    new = [(200, "such a blorkhead here"), (201, "blor-khead"), (202, "a snivxelnit"), (203, "b l o r k h e a d"), (204, prose(999, 50))]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(make_docs(new + ODD), model).collect()}
    assert all(scores[i] >= 0.5 for i in (200, 201, 202, 203))
    assert all(scores[i] < 0.5 for i in (204, 900, 901, 902, 903, 904))
    inside = ["unbelievable/blorkhead", "what\u00a0a\u00a0blorkhead", "y o u a r e a b l o r k h e a d", "那真是一个很大的blorkhead啊", "q" * 70_000 + "snivelnit"]
    found = toxicity.score_toxicity(make_docs(list(enumerate(inside))), model).collect()
    assert all(r.score >= 0.5 for r in found)
    untaught = toxicity.train_toxicity_model(make_docs(rows), labels.where("toxic = 0"))
    assert toxicity.score_toxicity(make_docs(new), untaught).agg(F.max("score")).first()[0] < 0.5


@pytest.mark.parametrize(("k", "n", "rate"), [(0, 10, 0.1), (3, 50, 0.2), (7, 2000, 0.01)])
def test_binomial_tail_is_exact(spark, k, n, rate):
    exact = sum(math.comb(n, j) * rate**j * (1 - rate) ** (n - j) for j in range(k + 1))
    found = spark.range(1).select(quality.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), rate)).first()[0]
    assert found == pytest.approx(exact, rel=1e-9)


def test_certified_rules_reject_junk_and_keep_good_texts(spark, make_docs):
    ids = range(1000, 2600)
    rows = [(i, prose(i, 20) if i % 4 else " ".join(f"{w}#%$" for w in prose(i, 20).split()), "en") for i in ids]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in ids], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.judge_quality(make_docs(rows + ODD), labels).collect()}
    assert all(found[i].kept == (i % 4 > 0) for i in ids)
    assert all(found[i].base_failed and not found[i].kept for i in (900, 901, 902, 903, 904))
    few = quality.judge_quality(make_docs(rows[:40]), labels).where("not kept").count()
    assert few == 0  # too few labels prove nothing


def test_few_hundred_labels_certify_cutoffs_for_each_language(spark, make_docs):
    ids = range(1000, 2600)
    rows = [(i, prose(i, 20) if i % 5 else " ".join(f"{w}#%$" for w in prose(i, 20).split()), f"l{i % 4}") for i in ids]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in ids], "doc_id long, quality int")
    found = {r.doc_id: r.kept for r in quality.judge_quality(make_docs(rows), labels).collect()}
    assert found == {i: i % 5 > 0 for i in ids}


def test_cutoffs_hold_the_limit_together(spark, make_docs):
    # Good texts have symbols or capitals in 4 % of cases each: either rule alone is within the limit, both are not.
    def text(i):
        words = prose(i, 20)
        return " ".join(f"{w}#%$" for w in words.split()) if i % 25 == 0 else words.upper() if i % 25 == 1 else words

    ids = range(4000)
    rows = [(i, text(i), "en") for i in ids] + [(i + 4000, text(i % 2), "en") for i in ids]
    labels = spark.createDataFrame([(i, int(i < 4000)) for i in range(8000)], "doc_id long, quality int")
    kept = quality.judge_quality(make_docs(rows), labels).where("doc_id < 4000 and kept").count()
    assert kept >= 0.95 * 4000


def test_repeated_words_count_every_window(make_docs):
    texts = [(1, "a b c d e x a b c d e"), (2, "z " * 9), (3, "a b c d"), (4, "1 2 3 4 5 6 1 2 3 4 5 6 7")]
    found = {r.doc_id: (r.n_words, r.n_repeat_words) for r in quality.measure(make_docs(texts).drop("n_words")).collect()}
    assert found == {1: (11, 10), 2: (9, 9), 3: (4, 0), 4: (13, 12)}


def test_url_scores_are_likelihood_ratios(spark):
    seen = {"allow": ["good.org/news/a", "good.org/news/b", "fine.org/"], "block": ["bad.net/win/a", "bad.net/spam"]}

    def likelihood(side, context, char):
        """Probability of a character after a context, smoothed with that after the next shorter one."""
        shorter = likelihood(side, context[1:], char) if context else 1 / 256
        padded = ["\x02" * MAX_ORDER + url + "\x03" for url in seen[side]]
        after = [t[i] for t in padded for i in range(MAX_ORDER, len(t)) if t[i - len(context) : i] == context]
        return (after.count(char) + len(set(after)) * shorter) / (len(after) + len(set(after))) if after else shorter

    def expected(url):
        text = "\x02" * MAX_ORDER + url + "\x03"
        places = [(text[i - MAX_ORDER : i], text[i]) for i in range(MAX_ORDER, len(text))]
        return sum(math.log(likelihood("allow", *p) / likelihood("block", *p)) for p in places) / len(places)

    rows = [(url, "", side) for side, urls in seen.items() for url in urls]
    model = train_url_model(spark.createDataFrame(rows, "host string, path string, verdict string"))
    unseen = ["good.org/spam", "bad.org/zz/ü", "qqq", ""]
    scored = score_urls(spark.createDataFrame([(url, "") for url in unseen], "host string, path string"), model).collect()
    assert {r.host: r.score for r in scored} == pytest.approx({url: expected(url) for url in unseen})


def test_url_rules_and_odd_urls(spark):
    cases = {
        "http://a.example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "x://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://notexample.com/fr/": ("notexample.com", "/fr/", None, None),
        "http://b.org/fr/#": ("b.org", "/fr/", "org/fr/", "allow"),
        "http://net?x": ("net", "", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    table = spark.createDataFrame([(url, "old") for url in cases] * 2, "url string, host string")
    result = judge_urls(table).collect()
    assert len(result) == 2 * len(cases)
    for row in result:
        host, path, rule, verdict = cases[row.url]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert judge_urls(table.where("false")).count() == 0
