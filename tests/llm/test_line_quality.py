import itertools

import numpy as np
import pytest

from caseaudit.llm import line_quality
from caseaudit.llm.line_quality import _Chains

# Made-up lines of prose and of page furniture.
PROSE = ["the house by the lake was sold last year", "a letter from the council arrived in the morning.",
         "they walked home and talked about the plans", "nobody knew who had painted the door green."]
JUNK = ["home | about | login | cart", "*** BUY *** NOW *** $$$ ***", "menu menu menu menu menu", "## ## >> >> 404 404"]


def _text(rng, junk):
    lines = [str(x) for x in rng.choice(PROSE, rng.integers(2, 7))]
    return "\n".join([lines[0], *map(str, rng.choice(JUNK, 6))] if junk else lines)


@pytest.fixture(scope="module")
def model_and_texts(spark):
    rng = np.random.default_rng(4)
    rows = [(n, _text(rng, n % 4 == 0), n % 4 > 0) for n in range(400)]
    documents = spark.createDataFrame([(n, t, "x", 1.0) for n, t, _ in rows],
                                      "doc_id BIGINT, text STRING, quality STRING, score DOUBLE")
    labels = spark.createDataFrame([(n, int(good)) for n, _, good in rows[:300]] + [(None, 1), (5, None)],
                                   "doc_id BIGINT, quality INT")
    return line_quality.train(documents, labels), documents, {n: good for n, _, good in rows}


def test_held_out_documents_are_told_apart(model_and_texts):
    model, documents, good = model_and_texts
    scores = {r.doc_id: r.score for r in line_quality.score(documents, model).collect()}
    assert len(scores) == 400
    assert np.mean([(scores[n] >= 0.5) == good[n] for n in range(300, 400)]) > 0.97


def test_good_lines_are_found_inside_bad_documents(spark, model_and_texts):
    model = model_and_texts[0]
    text = "\n".join([*PROSE, *JUNK, *JUNK])
    lines = line_quality.score(spark.createDataFrame([(1, text)], "doc_id BIGINT, text STRING"), model).first().good_lines
    assert np.mean(lines[:3]) > 0.5 > np.mean(lines[5:])


def test_odd_rows_have_scores(spark, model_and_texts):
    model = model_and_texts[0]
    rows = [(1, None), (1, None), (2, ""), (None, "\n\n"), (3, "x" * 3_000_000), (4, "a\n" * 50_000)]
    frame = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    got = line_quality.score(frame, model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert {len(r.good_lines) for r in got if r.doc_id in (1, 2)} == {1}
    assert line_quality.score(frame.limit(0), model).count() == 0


@pytest.mark.parametrize("labels,expected", [([], 1.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0)])
def test_labels_of_one_kind_give_that_label(spark, labels, expected):
    documents = spark.createDataFrame([(1, PROSE[0])], "doc_id BIGINT, text STRING")
    model = line_quality.train(documents, spark.createDataFrame(labels, "doc_id BIGINT, quality INT"))
    assert line_quality.score(documents, model).first().score == pytest.approx(expected, abs=1e-6)


def test_chances_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(2)
    sizes, change = np.array([3, 1, 5, 2]), rng.normal(size=(2, 2))
    unary = rng.normal(size=sizes.sum())
    forward, backward = _Chains(sizes).odds(unary, change)
    got = 1 / (1 + np.exp(-forward - backward))
    start = 0
    for size in sizes:
        total, good = 0.0, np.zeros(size)
        for labels in itertools.product((0, 1), repeat=int(size)):
            weight = np.exp(unary[start:start + size] @ labels + sum(change[a][b] for a, b in zip(labels, labels[1:])))
            total += weight
            good += weight * np.array(labels)
        assert np.allclose(got[start:start + size], good / total)
        start += size
