"""The pipeline's steps on odd rows, and the text jobs on small tables."""

import pytest

from caseaudit.llm import queries, stages

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, removed_lines STRING, score INT"
ITEM = " ".join(f"question{n}" for n in range(12))
PROSE = "\n".join(f"line {n} of prose number{n} with words{n} that{n} differ{n}" for n in range(9))
# Invented texts: NULL, empty, repeated, a near copy, a repeated line, a benchmark item.
TEXTS = [(1, PROSE), (2, PROSE), (3, None), (4, ""), (5, f"before it {ITEM} and after it"), (6, "short text of its own"),
         (6, "short text of its own"), (None, "a text without a key"), (7, "long " * 3000 + "\n" + "other words here")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame([(d, t, "en", "s", 0, "x", 1) for d, t in TEXTS], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id BIGINT, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    return folder


GONE = {"drop_toxic": set(), "drop_repeated_lines": set(), "drop_near_duplicates": {2, 4}, "drop_benchmark_leaks": {5}}


@pytest.mark.parametrize("step", GONE)
def test_steps_keep_columns_and_clean_documents(spark, folder, step):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = getattr(stages, step)(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(d) for d, _ in TEXTS if d not in GONE[step])
    assert all(r.removed_lines == "x" and r.score == 1 for r in rows)
    if step == "drop_repeated_lines":
        texts = {r.doc_id: r.text for r in rows}
        assert texts[1] == PROSE and not texts[2].strip() and texts[3] is None
    assert getattr(stages, step)(spark, docs.limit(0), folder).count() == 0


def test_packing_places_every_document(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = stages.pack_sequences(spark, docs, folder).collect()
    assert len([r for r in pieces if r.piece == 0]) == len(TEXTS)


def test_jobs_give_one_row_per_document(spark, folder):
    for job in (queries.toxicity_scores, queries.quality_scores, queries.secret_spans, queries.quality_verdicts,
                queries.near_duplicate_documents):
        assert job(spark, folder).count() == len(TEXTS), job.__name__
    parts = {r.doc_id: r.held_out for r in queries.quality_scores(spark, folder).collect()}
    assert parts[None] is False and set(parts.values()) <= {True, False}
