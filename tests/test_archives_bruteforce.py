"""Archive and inbox jobs compared with plain Python over the same rows."""

from collections import Counter
from itertools import combinations

import pytest

from helpers import ODD, SF_SMALL
from recordflow.plans import archives
from python_rules import decode, md5, rows, tokens, utf8_problems

DATA = pytest.mark.parametrize("data_dir", [SF_SMALL, ODD], ids=["sf0.01", "odd"])


def stored(data_dir):
    return rows(data_dir, "packed_files")


def listed(data_dir):
    return [r for r in rows(data_dir, "small_files") if r["content"] is not None]


def word_totals(contents):
    c = Counter()
    for data in contents:
        c.update(tokens(decode(data)))
    return c


@DATA
def test_archive_word_count(spark, data_dir):
    want = word_totals(r["context"] for r in stored(data_dir))
    got = {r["word"]: r["count"] for r in archives.archive_word_count(spark, data_dir).collect()}
    assert got == dict(want)
    assert "" in got or not any("" == w for w in want)


@DATA
def test_pack_and_count_words(spark, data_dir):
    want = word_totals(r["content"] for r in listed(data_dir))
    got = {r["word"]: r["count"] for r in archives.pack_and_count_words(spark, data_dir).collect()}
    assert got == dict(want)


@DATA
def test_word_count_merge(spark, data_dir):
    want = word_totals(r["context"] for r in stored(data_dir)) + word_totals(r["content"] for r in listed(data_dir))
    table = f"{spark.sparkContext.getCheckpointDir()}/merge-{abs(hash(data_dir))}"
    first = {r["word"]: r["count"] for r in archives.word_count_merge(spark, data_dir, table).collect()}
    again = {r["word"]: r["count"] for r in archives.word_count_merge(spark, data_dir, table).collect()}
    assert first == dict(want)
    assert again == first


@DATA
def test_word_count_by_record_and_document_frequency(spark, data_dir):
    per_record = Counter()
    docs = Counter()
    for r in stored(data_dir):
        c = Counter(tokens(decode(r["context"])))
        for w, n in c.items():
            per_record[(r["archive"], r["record_no"], w)] += n
            docs[w] += 1
    got = {(r["archive"], r["record_no"], r["word"]): r["count"] for r in archives.word_count_by_record(spark, data_dir).collect()}
    assert got == dict(per_record)
    totals = word_totals(r["context"] for r in stored(data_dir))
    freq = {r["word"]: (r["records"], r["count"]) for r in archives.word_document_frequency(spark, data_dir).collect()}
    assert freq == {w: (docs[w], totals[w]) for w in totals}


@DATA
def test_top_words(spark, data_dir):
    totals = word_totals(r["context"] for r in stored(data_dir))
    order = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    got = [(r["rank"], r["word"], r["count"]) for r in archives.top_words(spark, data_dir).orderBy("rank").collect()]
    assert got == [(i + 1, w, c) for i, (w, c) in enumerate(order)]


@DATA
def test_approx_top_words_and_distinct(spark, data_dir):
    totals = word_totals(r["context"] for r in stored(data_dir))
    counts = sorted(totals.values(), reverse=True)
    c100 = counts[min(99, len(counts) - 1)]
    got = archives.approx_top_words(spark, data_dir).collect()
    assert len(got) == min(100, len(totals))
    assert len({r["word"] for r in got}) == len(got)
    for r in got:
        assert totals[r["word"]] >= 0.95 * c100
        assert abs(r["count_est"] - totals[r["word"]]) <= 0.01 * totals[r["word"]]
    est = archives.approx_distinct_words(spark, data_dir).first()["words_est"]
    assert abs(est - len(totals)) <= 0.02 * len(totals)


@DATA
def test_inspect_and_token_stats(spark, data_dir):
    records = {(r["archive"], r["record_no"]): r for r in stored(data_dir)}
    inspected = archives.inspect_archive(spark, data_dir).collect()
    assert len(inspected) == len(records)
    for r in inspected:
        src = records[(r["archive"], r["record_no"])]
        assert r["fileName"] == src["file_name"]
        assert r["text"] == decode(src["context"])
        assert r["md5"] == md5(src["context"])
    for r in archives.record_token_stats(spark, data_dir).collect():
        data = records[(r["archive"], r["record_no"])]["context"]
        t = tokens(decode(data))
        valid = utf8_problems(data)[1] == 0
        assert (r["bytes"], r["valid_utf8"], r["tokens"], r["empty_tokens"], r["distinct_words"]) == (
            len(data), valid, len(t), t.count(""), len(set(t))
        )


@DATA
def test_invalid_utf8_report_and_inventory(spark, data_dir):
    want = {}
    inventory = {}
    for r in stored(data_dir):
        first, count = utf8_problems(r["context"])
        if count:
            want[(r["archive"], r["record_no"])] = (r["file_name"], len(r["context"]), first, count)
        inv = inventory.setdefault(r["archive"], [0, 0, 0, 0, set()])
        inv[0] += 1
        inv[1] += len(r["context"])
        inv[2] += len(r["context"]) == 0
        inv[3] += count > 0
        inv[4].add(r["file_name"])
    got = {
        (r["archive"], r["record_no"]): (r["fileName"], r["bytes"], r["first_bad_offset"], r["replacements"])
        for r in archives.invalid_utf8_report(spark, data_dir).collect()
    }
    assert got == want
    got_inv = {
        r["archive"]: (r["records"], r["bytes"], r["empty_records"], r["invalid_utf8"], r["names"])
        for r in archives.archive_inventory(spark, data_dir).collect()
    }
    assert got_inv == {a: (v[0], v[1], v[2], v[3], len(v[4])) for a, v in inventory.items()}


@DATA
def test_file_size_quantiles(spark, data_dir):
    sizes = sorted(len(r["content"]) for r in listed(data_dir))
    n = len(sizes)
    for r in archives.file_size_quantiles(spark, data_dir).collect():
        lo = sum(1 for s in sizes if s < r["bytes"])
        hi = sum(1 for s in sizes if s <= r["bytes"])
        target = r["p"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def word_set(data: bytes) -> set:
    return {t for t in tokens(decode(data)) if t != ""}


@DATA
def test_near_duplicate_pairs(spark, data_dir):
    sets = {}
    for r in listed(data_dir):
        ws = word_set(r["content"])
        if len(ws) >= 5:
            sets[r["path"]] = ws
    truth = {}
    for a, b in combinations(sorted(sets, key=lambda p: p.encode("utf-8")), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.7:
            truth[(a, b)] = j
    got = {(r["path_a"], r["path_b"]): r["jaccard"] for r in archives.near_duplicate_file_pairs(spark, data_dir).collect()}
    for pair, j in got.items():
        assert pair[0].encode("utf-8") < pair[1].encode("utf-8")
        assert pair in truth and abs(truth[pair] - j) < 1e-9
    strong = [p for p, j in truth.items() if j >= 0.9]
    if strong:
        assert sum(p in got for p in strong) >= 0.95 * len(strong)


@DATA
def test_near_duplicate_clusters_are_chained_pairs(spark, data_dir):
    pairs = {(r["path_a"], r["path_b"]) for r in archives.near_duplicate_file_pairs(spark, data_dir).collect()}
    clusters = {r["path"]: r["cluster"] for r in archives.near_duplicate_clusters(spark, data_dir).collect()}
    for a, b in pairs:
        assert clusters.get(a) is not None and clusters.get(a) == clusters.get(b)


@DATA
def test_inspect_archive_gbk(spark, data_dir):
    records = {(r["archive"], r["record_no"]): r for r in stored(data_dir)}
    got = archives.inspect_archive_gbk(spark, data_dir).collect()
    assert len(got) == len(records)
    for r in got:
        src = records[(r["archive"], r["record_no"])]
        assert r["text"] == src["context"].decode("gbk", "replace")
        assert r["md5"] == md5(src["context"])
