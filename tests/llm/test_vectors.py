"""Operators on vectors against plain numpy over the whole small tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm import negatives, whitening

SCHEMA = "vec_id long, embedding array<double>, label int, n string"


def table(spark, vectors, labels=None):
    rows = [(i, None if v is None else list(map(float, v)), labels[i] if labels else 0, "kept") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("kind", ["plain", "low rank", "equal values", "clusters"])
def test_contours_find_the_leading_eigenvectors(kind):
    random = np.random.default_rng(3)
    points = random.standard_normal((12 if kind == "low rank" else 300, 24)) * (1 + np.arange(24) % 5)
    matrix = np.cov(points.T)
    if kind == "equal values":
        matrix = np.eye(24) * 7
    if kind == "clusters":
        turn = np.linalg.qr(random.standard_normal((24, 24)))[0]
        matrix = turn @ np.diag([9.0] * 11 + [4.0] * 13) @ turn.T
    values, vectors = whitening.leading_components(matrix, 16)
    exact = np.linalg.eigvalsh(matrix)[::-1][: 11 if kind == "low rank" else 16]
    assert values == pytest.approx(exact, rel=1e-9)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-10 * values[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    assert whitening.count_above(matrix, values[-1] * 0.999) >= len(values)


def test_whitening_equals_numpy_with_copies_and_damaged_rows(spark):
    random = np.random.default_rng(5)
    whole = (random.standard_normal((80, 6)) * 50).astype(int) + 1_000_000
    whole[40:60] = whole[0]  # copies have no weight
    damaged = [None, [1, 2], [], [math.nan] * 6, [math.inf] + [1] * 5]
    found = whitening.whiten(table(spark, [*whole, *damaged]), components=4).toPandas()
    assert len(found) == 80 * 4 and found.n.eq(60).all() and found.identity_error.max() < 1e-9
    fit = np.unique(whole, axis=0)
    apart = whole * len(fit) - fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = apart / len(fit) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    ours = found.sort_values(["vec_id", "component"])
    got = ours.whitened.to_numpy().reshape(-1, 4)
    assert np.abs(got * np.sign((got * expected).sum(axis=0)) - expected).max() < 1e-8
    assert (ours.deviation.to_numpy()[::4] == (apart**2).sum(axis=1)).all()
    assert ours.explained.to_numpy()[:4] == pytest.approx(values[::-1][:4] / values.sum())


def test_whitening_without_variance(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    equal = whitening.whiten(table(spark, [[3, 4], [3, 4], None]))
    assert equal.count() == 0 and equal.columns[:2] == ["vec_id", "component"]


def mined_by_hand(vectors, labels, is_anchor):
    rows = [(i, np.floor(np.array(v) * negatives.SCALE).astype(object), labels[i]) for i, v in enumerate(vectors) if labels[i] is not None]
    found = set()
    for i, vector, label in rows:
        if not is_anchor(i):
            continue
        scored = sorted((-int(vector @ other), j, kind) for j, other, kind in rows if j != i)
        for minus, j, _ in [row for row in scored if row[2] == label][: negatives.POSITIVES]:
            near = [(-m, k) for m, k, kind in scored if kind != label and 50 * -minus <= 100 * -m <= 95 * -minus]
            found |= {(i, j, rank + 1, k, -minus, score) for rank, (score, k) in enumerate(near[: negatives.NEGATIVES])}
    return found


@pytest.mark.parametrize("spread", [0.1, 40.0, 20_000.0])  # scores that fit 24, 53 and 63 bits
def test_hard_negatives_equal_brute_force(spark, spread):
    random = np.random.default_rng(7)
    vectors = random.standard_normal((300, 12)) * spread + spread
    vectors[50:90] = vectors[10]  # ties
    labels = [None if i % 41 == 0 else int(i % 3 > 0) + 2 * (i % 50 == 1) for i in range(300)]
    rows = table(spark, [*vectors, None, [1.0], [math.nan] * 12], [*labels, 0, 0, 0])
    found = negatives.mine_hard_negatives(rows, F.col("vec_id") % 10 == 0, block_rows=70)
    assert {tuple(row) for row in found.collect()} == mined_by_hand(vectors, labels, lambda i: i % 10 == 0)


def test_no_negatives_without_rows(spark):
    assert negatives.mine_hard_negatives(table(spark, []), F.lit(True)).count() == 0
    assert negatives.mine_hard_negatives(table(spark, [[1, 0]]), F.lit(True)).count() == 0
    assert negatives.mine_hard_negatives(table(spark, [[1, 0], [1, 1]]), F.lit(None).cast("boolean")).count() == 0
