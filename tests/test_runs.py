"""Whole runs: tables as folders, older snapshots beside new ones, stopped batches, stored reports."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from caseaudit import jobs
from caseaudit.functions.dates import coerce_datetime
from caseaudit.operators.rules import apply_rule_table
from caseaudit.plans import batch
from caseaudit.schemas import AUDIT_RULES
from caseaudit.sources.tables import SchemaMismatch
from tests.conftest import bag


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    """The case tables with tasks as a folder of part files."""
    out = str(tmp_path_factory.mktemp("tables"))
    for name in ("cases", "case_info", "tasks"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


def test_streams_read_a_table_stored_as_a_folder(spark, folder):
    assert bag(jobs.stream_case_task_summary(spark, folder).collect()) == bag(
        jobs.case_task_summary(spark, folder).collect())
    assert bag(jobs.stream_time_registration_only(spark, folder).collect()) == bag(
        jobs.time_registration_only(spark, folder).collect()) != bag([])


def test_streams_refuse_files_that_lack_a_column(spark, folder, out_dir):
    spark.read.parquet(f"{folder}/tasks.parquet").drop("finished_date").write.parquet(f"{out_dir}/t/tasks.parquet")
    with pytest.raises(SchemaMismatch):
        jobs.stream_case_task_summary(spark, f"{out_dir}/t")


@pytest.mark.parametrize("job", [jobs.report_snapshot, jobs.report_csv_snapshot, jobs.excluded_cases,
                                 jobs.worker_report_split])
def test_only_this_runs_snapshot_is_returned(spark, folder, out_dir, job):
    first = job(spark, folder, out_dir, "2020-01-01").count()
    assert job(spark, folder, out_dir).count() == first > 0


def test_thousands_of_rules(spark):
    rows = [(n, "title", kind, f"no {n}", True) for n, kind in enumerate(["contains"] * 5001 + ["starts_with"] * 200)]
    cases = spark.createDataFrame([("has No 4999 inside",), ("no 5100",), ("kept",)], "title STRING")
    assert apply_rule_table(cases, spark.createDataFrame(rows, AUDIT_RULES)).collect() == [("kept",)]


def test_a_batch_that_fails_leaves_no_staging(spark, folder, out_dir, monkeypatch):
    def fail(*_):
        raise OSError("disk full")

    staged = batch.staging_path(spark, out_dir, "20240305").removeprefix("file:")
    with monkeypatch.context() as broken:
        broken.setattr(batch, "write_snapshot", fail)
        with pytest.raises(OSError):
            jobs.report_batch(spark, folder, out_dir, "20240305")
    assert not os.path.exists(staged)


def test_a_rerun_removes_what_a_killed_batch_staged(spark, folder, out_dir, monkeypatch):
    staged = batch.staging_path(spark, out_dir, "20240305").removeprefix("file:")
    with monkeypatch.context() as killed:
        killed.setattr(batch, "remove_own_folder", lambda *_: None)
        jobs.report_batch(spark, folder, out_dir, "20240305")
    assert os.path.exists(staged)
    assert all(r["rows"] > 0 for r in jobs.report_batch(spark, folder, out_dir, "20240305").collect())
    assert not os.path.exists(staged)


def test_stored_reports_are_saved_by_name(spark, folder, out_dir):
    files = {"by_state": "SELECT state, count(*) AS n FROM cases GROUP BY state;", "none": "SELECT * FROM tasks WHERE false"}
    for name, text in files.items():
        with open(f"{out_dir}/{name}.sql", "w", encoding="utf-8") as f:
            f.write(text)
    pairs = [(n, f"{out_dir}/{n}.sql") for n in files]
    rows = {r["report"]: r for r in jobs.stored_report_batch(spark, folder, pairs, out_dir, "20240305").collect()}
    assert rows["by_state"]["column_names"] == ["state", "n"] and rows["by_state"]["rows"] > 1
    assert rows["none"]["rows"] == 0 and os.path.isdir(f"{out_dir}/none/run_date=20240305")
    with pytest.raises(ValueError, match="repeat"):
        jobs.stored_report_batch(spark, folder, pairs[:1] * 2, out_dir)


def test_only_whole_iso_moments_are_coerced(spark):
    texts = ["2024-02-29", "2024-02-29 10:00:00", "2024-02-29 10:00:00.5", "2024-02-29\n", "2023-02-29", ""]
    df = spark.createDataFrame([(t,) for t in texts], "case_date STRING")
    assert [r[0] for r in coerce_datetime(df).collect()] == [
        dt.datetime(2024, 2, 29), dt.datetime(2024, 2, 29, 10), None, None, None, None]


def test_an_empty_worker_is_not_a_missing_one(spark, out_dir):
    from caseaudit.sources import snapshots
    df = spark.createDataFrame([("", 1), (None, 2), ("w", 3)], "worker STRING, n INT")
    snapshots.write_split_snapshot(df, out_dir, "r", "20240305")
    back = snapshots.read_split_snapshot(spark, out_dir, "r", "20240305", schema=df.schema)
    assert bag(back.collect()) == bag(df.collect())
    assert back.select(F.input_file_name()).distinct().count() <= 3
