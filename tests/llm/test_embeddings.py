import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseaudit.llm import hard_negatives, whitening


def _vectors(n, size, seed, scale=40):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, size)) * rng.uniform(0.3, 2, size) + rng.normal(size=(n, 1))
    return np.rint(scale * x).astype(int)


def test_whitened_components_equal_those_of_the_exact_covariance(spark):
    x = _vectors(300, 12, 1) + 1_000_000
    frame = spark.createDataFrame([(n, r.tolist(), "x") for n, r in enumerate(x)],
                                  "vec_id BIGINT, embedding ARRAY<BIGINT>, row STRING")
    rows = whitening.whiten(frame, 5).collect()
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    got = np.zeros((300, 5))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 300 and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
        exact = [300 * int(v) - int(s) for v, s in zip(x[r.vec_id], x.sum(axis=0))]
        assert r.deviation == sum(v * v for v in exact)
    wanted = centred @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert len(rows) == 1500 and np.allclose(np.abs(got), np.abs(wanted))
    assert np.allclose(got.T @ got / 300, np.eye(5))


def test_vectors_without_use_or_variance(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [math.nan, 1.0]), (5, [math.inf, 1.0]), (6, []),
            (7, [3.0, 2.0]), (7, [3.0, 2.0]), (None, [5.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    usable = whitening.usable_vectors(frame)
    assert sorted(str(r.vec_id) for r in usable.collect()) == ["1", "7", "7", "None"]
    # The second dimension is constant, so there is one component.
    found = whitening.whiten(usable).collect()
    assert len(found) == 4 and {r.component for r in found} == {1} and {r.explained for r in found} == {1.0}
    assert whitening.whiten(usable.where("vec_id = 7")).count() == 0
    assert whitening.whiten(frame.limit(0)).count() == 0


def _brute_force(rows, positives=5, negatives=10):
    found = set()
    anchors = {i: (label, x) for i, label, x in sorted(rows, reverse=True) if i % 10 == 0}
    for a, (label, x) in anchors.items():
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, other, y in rows)
        near = [(-s, i) for s, i, other in scored if other == label and i != a][:positives]
        for score, i in near:
            fits = [(-s, j) for s, j, other in scored if other != label and 30 * score <= -100 * s <= 90 * score]
            found.update((a, i, rank, j, score, s) for rank, (s, j) in enumerate(fits[:negatives], 1))
    return found


@pytest.mark.parametrize("seed,copies,scale", [(1, 0, 40), (2, 120, 40), (3, 0, 1)])
def test_mined_negatives_equal_brute_force(spark, monkeypatch, seed, copies, scale):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 30)
    monkeypatch.setattr(hard_negatives, "FIRST", 1)  # several rounds of falling thresholds
    monkeypatch.setattr(hard_negatives, "WIDER", 12)
    x = _vectors(500, 20, seed, scale)
    x[:copies] = x[0]  # one vector that many rows share; small scales give ties
    rng = np.random.default_rng(seed)
    rows = [(n, int(label), r.tolist()) for n, label, r in zip(range(500), rng.integers(0, 4, 500) ** 2 // 3, x)]
    frame = spark.createDataFrame([(*r, 7) for r in rows], "id BIGINT, label INT, x ARRAY<INT>, search INT")
    got = [tuple(r) for r in hard_negatives.mine(frame, F.col("id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == _brute_force(rows)


def test_rows_that_cannot_be_mined(spark):
    rows = [(10, 1, [3, 4]), (10, 1, [3, 4]), (11, None, [3, 4]), (None, 1, [3, 4]), (12, 2, None), (13, 2, [1, None]),
            (14, 2, [2, 3]), (15, 1, [4, 4])]
    frame = spark.createDataFrame(rows, "id BIGINT, label INT, x ARRAY<INT>")
    anchor = F.col("id") % 10 == 0
    assert [tuple(r) for r in hard_negatives.mine(frame, anchor).collect()] == [(10, 15, 1, 14, 28, 18)]
    for none in (frame.limit(0), frame.where("id = 10"), frame.where("id > 10")):
        assert hard_negatives.mine(none, anchor).count() == 0


def test_pairs_above_a_threshold_are_complete():
    rows, anchors = _vectors(400, 30, 5).astype(float), _vectors(40, 30, 6).astype(float)
    scores = rows @ anchors.T
    least = np.quantile(scores, 0.98, axis=0)
    row, anchor, value = hard_negatives.pairs_above(rows, anchors, least)
    assert set(zip(row, anchor)) == set(zip(*np.nonzero(scores >= least)))
    assert np.allclose(value, scores[row, anchor])
