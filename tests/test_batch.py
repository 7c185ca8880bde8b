"""The report batch: one read, dated snapshots, reruns and empty reports."""

# The stopped attempt below is staged by the test itself.

import pytest

from caseaudit.plans import backlog as B
from caseaudit.plans.batch import run_reports, snapshot_counts
from caseaudit.sources.snapshots import complete_run_dates, read_snapshots, write_snapshot
from caseaudit.sources.tables import read_case_tables
from tests.conftest import bag


@pytest.fixture(scope="module")
def tables(spark, data_root):
    t = read_case_tables(spark, f"{data_root}/odd")
    return t["cases"], t["case_info"], t["tasks"]


def test_batch_writes_each_report(spark, tables, out_dir):
    cases, info, tasks = tables
    counts = {r["report"]: (r["run_date"], r["rows"])
              for r in run_reports(spark, cases, info, tasks, out_dir, "2024-03-05").collect()}
    assert set(counts) == set(B.REPORTS)
    for report in B.REPORTS:
        expected = B.backlog_report(cases, info, tasks, report)
        snap = read_snapshots(spark, out_dir, report, "20240305").drop("run_date")
        assert counts[report] == ("20240305", expected.count())
        assert bag(snap.collect()) == bag(expected.collect())
        assert snap.collect() == expected.collect()


def test_rerun_replaces_and_keeps_other_dates(spark, tables, out_dir):
    cases, info, tasks = tables
    run_reports(spark, cases, info, tasks, out_dir, "20240301")
    first = snapshot_counts(spark, out_dir, "20240301").collect()
    run_reports(spark, cases, info, tasks, out_dir, "20240302")
    # A stopped attempt for 20240302: rows written without the completion marker.
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        write_snapshot(cases.limit(3), out_dir, B.REPORTS[1], "20240303")
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert "20240303" not in complete_run_dates(spark, out_dir, B.REPORTS[1])
    run_reports(spark, cases, info, tasks, out_dir, "20240303")
    again = run_reports(spark, cases, info, tasks, out_dir, "20240302").collect()
    assert {r["report"]: r["rows"] for r in again} == {r["report"]: r["rows"] for r in first}
    assert snapshot_counts(spark, out_dir, "20240303").collect() == first
    assert snapshot_counts(spark, out_dir, "20240301").collect() == first


def test_empty_report_gets_empty_snapshot(spark, tables, out_dir):
    cases, info, tasks = tables
    counts = run_reports(spark, cases, info, tasks.limit(0), out_dir, "20240305").collect()
    by_report = {r["report"]: r["rows"] for r in counts}
    assert by_report["time_registration_only"] == 0
    assert by_report["open_without_start"] == 0
    assert "20240305" in complete_run_dates(spark, out_dir, "time_registration_only")
    assert read_snapshots(spark, out_dir, "time_registration_only", "20240305").count() == 0


def test_quarantine_beside_reports(spark, tables, out_dir):
    cases, info, tasks = tables
    run_reports(spark, cases, info, tasks, out_dir, "20240305", quarantine=True)
    assert complete_run_dates(spark, out_dir, "excluded_cases") == ["20240305"]
