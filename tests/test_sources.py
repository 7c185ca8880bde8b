"""Sources and sinks: declared-schema reads, SQL files, dated snapshots and their text form."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T
from pyspark.errors import ParseException

from caseaudit import jobs
from caseaudit.schemas import REPORT, TASKS
from caseaudit.sources import snapshots as SN
from caseaudit.sources.sqlfile import packaged_query, run_sql_file
from caseaudit.sources.tables import SchemaMismatch, conform, read_case_tables, read_parquet
from tests.conftest import bag


def _report_rows(spark, n, prefix="S"):
    rows = [(f"{prefix}-{i}", dt.date(2024, 3, i + 1), None, dt.date(2024, 1, 1), f" addr {i}", "t", "Byg",
             "w", "Oplyst") for i in range(n)]
    return spark.createDataFrame(rows, REPORT)


def test_snapshot_replaces_same_day_and_keeps_others(spark, out_dir):
    SN.write_snapshot(_report_rows(spark, 3), out_dir, "r", "20240301")
    SN.write_snapshot(_report_rows(spark, 2), out_dir, "r", "20240302")
    SN.write_snapshot(_report_rows(spark, 3), out_dir, "r", "20240302")
    SN.write_snapshot(_report_rows(spark, 0), out_dir, "r", "20240302")
    assert SN.read_snapshots(spark, out_dir, "r", "20240302").count() == 0
    assert SN.read_snapshots(spark, out_dir, "r", "20240301").count() == 3
    all_rows = SN.read_snapshots(spark, out_dir, "r")
    assert all_rows.schema["run_date"].dataType == T.StringType()
    assert all_rows.schema["case_date"].dataType == T.DateType()
    assert {r["run_date"] for r in all_rows.collect()} == {"20240301"}


def test_snapshot_without_marker_is_not_read(spark, out_dir):
    SN.write_snapshot(_report_rows(spark, 3), out_dir, "r", "20240301")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        SN.write_snapshot(_report_rows(spark, 5), out_dir, "r", "20240302")
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert SN.complete_run_dates(spark, out_dir, "r") == ["20240301"]
    assert SN.read_snapshots(spark, out_dir, "r").count() == 3
    SN.write_snapshot(_report_rows(spark, 5), out_dir, "r", "20240302")
    assert SN.read_snapshots(spark, out_dir, "r", "20240302").count() == 5


def test_csv_snapshot_round_trip(spark, out_dir):
    # Made-up values with delimiters, quotes, line breaks, tabs and no-break spaces.
    tricky = ["a,b", 'say "hi"', "two\nlines", "\tlead", "trail\t", " nbsp ", "Åvej 1", None, " x "]
    rows = [(v, dt.date(2024, 3, 5), None, None, v, v, v, v, v) for v in tricky]
    df = spark.createDataFrame(rows, REPORT)
    SN.write_csv_snapshot(df, out_dir, "r", "20240305")
    back = SN.read_csv_snapshot(spark, out_dir, "r", "20240305")
    assert back.columns == list(REPORT.fieldNames())
    assert all(f.dataType == T.StringType() for f in back.schema.fields)
    got = bag(back.collect())
    want = bag([(v, "05-03-2024", None, None, v, v, v, v, v) for v in tricky])
    assert got == want
    files = [f for f in os.listdir(f"{out_dir}/r/run_date=20240305") if f.endswith(".csv")]
    with open(f"{out_dir}/r/run_date=20240305/{files[0]}", encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(f'"{c}"' for c in REPORT.fieldNames())


def test_declared_schema_checks(spark, out_dir):
    path = f"{out_dir}/tasks.parquet"
    spark.createDataFrame([("1", "Igang", "x", 7)], "case_id string, status string, title string, extra int") \
        .write.parquet(path)
    with pytest.raises(SchemaMismatch, match="finished_date"):
        read_parquet(spark, path, TASKS)
    wrong = f"{out_dir}/wrong.parquet"
    spark.createDataFrame([(1, "a")], "case_id int, status string").write.parquet(wrong)
    schema = T.StructType([T.StructField("case_id", T.StringType()), T.StructField("status", T.StringType())])
    with pytest.raises(SchemaMismatch, match="case_id"):
        read_parquet(spark, wrong, schema)


def test_declared_schema_drops_extra_and_widens(spark):
    df = spark.createDataFrame([(1, "a", dt.date(2024, 3, 5))], "n int, s string, d date")
    schema = T.StructType([T.StructField("d", T.TimestampNTZType()), T.StructField("n", T.LongType())])
    out = conform(df, schema)
    assert out.columns == ["d", "n"]
    assert out.first()["d"] == dt.datetime(2024, 3, 5)


def test_scan_keeps_every_row(spark, data_root):
    tasks = read_parquet(spark, f"{data_root}/odd/tasks.parquet", TASKS)
    raw = spark.read.parquet(f"{data_root}/odd/tasks.parquet")
    assert bag(tasks.collect()) == bag(raw.select(*TASKS.fieldNames()).collect())


def test_sql_file_matches_flagship(spark, data_root):
    tables = f"{data_root}/sf0.001"
    assert jobs.sql_file_report(spark, tables).collect() == jobs.time_registration_only(spark, tables).collect()


def test_sql_file_binds_parameters(spark, data_root, out_dir):
    path = f"{out_dir}/q.sql"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("SELECT count(*) AS n FROM tasks WHERE status = :status;\n")
    t = read_case_tables(spark, f"{data_root}/sf0.001")
    got = run_sql_file(spark, path, {"tasks": t["tasks"]}, {"status": "Igang"}).first()["n"]
    assert got == t["tasks"].where("status = 'Igang'").count()
    injected = run_sql_file(spark, path, {"tasks": t["tasks"]}, {"status": "x' OR '1'='1"}).first()["n"]
    assert injected == 0


def test_sql_file_failures(spark, out_dir):
    bad = f"{out_dir}/bad.sql"
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write("SELEC nothing FROM")
    with pytest.raises(ParseException):
        run_sql_file(spark, bad, {})
    latin = f"{out_dir}/latin.sql"
    with open(latin, "wb") as fh:
        fh.write("SELECT 'Åvej' AS a".encode("latin-1"))
    with pytest.raises(UnicodeDecodeError):
        run_sql_file(spark, latin, {})
    with pytest.raises(Exception):
        run_sql_file(spark, f"{out_dir}/missing.sql", {})
    assert "SELECT" in packaged_query("time_registration_only").upper()


def test_date_slices_cover_every_row_once(spark):
    from caseaudit.sources.tables import date_slices
    days = [None, dt.datetime(1900, 1, 1), dt.datetime(2015, 1, 1), dt.datetime(2019, 6, 30, 23, 59, 59),
            dt.datetime(2019, 7, 1), dt.datetime(2024, 12, 31), dt.datetime(2031, 1, 1)]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "id int, case_date timestamp_ntz")
    for n in (1, 2, 7):
        predicates = date_slices("case_date", "2015-01-01", "2025-01-01", n)
        assert len(predicates) == n
        seen = []
        for p in predicates:
            seen += [r["id"] for r in df.where(p).collect()]
        assert sorted(seen) == list(range(len(days)))
    with pytest.raises(ValueError):
        date_slices("case_date", "2025-01-01", "2015-01-01", 3)


@pytest.mark.parametrize("slices", [1, 2, 3, 16])
def test_key_slices_cover_every_row_once(spark, slices):
    from caseaudit.sources.tables import key_slices
    keys = [None, "", "00000000-0000-0000-0000-000000000000", "80000000-0000-0000-0000-000000000000",
            "7FFFFFFF-FFFF-FFFF-FFFF-FFFFFFFFFFFF", "ffffffff-0000-0000-0000-000000000000", "not a key"]
    keys += [f"{n:X}{n * 7 % 16:X}ABCDEF-1234" for n in range(16)] * 2
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id INT, case_id STRING")
    parts = [[r.id for r in df.where(p).collect()] for p in key_slices("case_id", slices)]
    assert len(parts) == slices and sorted(sum(parts, [])) == list(range(len(keys)))
    assert max(map(len, parts)) <= 32 / slices + 7


def test_csv_snapshot_with_danish_headings(spark, out_dir):
    from caseaudit.plans.backlog import DANISH_HEADINGS
    SN.write_csv_snapshot(_report_rows(spark, 2), out_dir, "r", "20240305", headings=DANISH_HEADINGS)
    folder = f"{out_dir}/r/run_date=20240305"
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    with open(f"{folder}/{files[0]}", encoding="utf-8") as fh:
        header = fh.readline().strip()
    assert header == ",".join(f'"{h}"' for h in DANISH_HEADINGS.values())
    assert SN.read_csv_snapshot(spark, out_dir, "r", "20240305").count() == 2


def test_report_changes_are_multiset_differences(spark, out_dir):
    rows = _report_rows(spark, 4)
    before = rows.unionByName(rows.limit(1))
    after = rows.where("case_no <> 'S-3'").unionByName(_report_rows(spark, 1, prefix="N"))
    SN.write_snapshot(before, out_dir, "r", "20240301")
    SN.write_snapshot(after, out_dir, "r", "20240302")
    got = sorted((r["change"], r["case_no"]) for r in SN.report_changes(spark, out_dir, "r", "20240301", "20240302").collect())
    assert got == [("entered", "N-0"), ("left", "S-0"), ("left", "S-3")]
    none_before = SN.report_changes(spark, out_dir, "r", "20240229", "20240302")
    assert none_before.where("change = 'entered'").count() == after.count()


def test_jdbc_table_names_need_two_or_three_parts(spark):
    from caseaudit.sources.tables import read_jdbc
    for bad in ("tasks", "a.b.c.d", "", "schema."):
        with pytest.raises(ValueError, match="two or three parts"):
            read_jdbc(spark, "jdbc:none://nowhere", bad, TASKS)


def test_split_snapshot_round_trip(spark, out_dir):
    # Made-up rows; one worker holds most of them, one row has no worker.
    rows = [(f"S-{i}", dt.date(2024, 3, 5), None, None, "a", "t", "Byg",
             "sb1000" if i % 4 else ("1234" if i % 8 else None), "Oplyst") for i in range(40)]
    df = spark.createDataFrame(rows, REPORT)
    SN.write_split_snapshot(df, out_dir, "r", "20240305")
    back = SN.read_split_snapshot(spark, out_dir, "r", "20240305")
    assert back.columns == list(REPORT.fieldNames())
    assert dict(back.dtypes)["worker"] == "string"
    assert bag(back.collect()) == bag(df.collect())
    folders = sorted(os.listdir(f"{out_dir}/r_by_worker/run_date=20240305"))
    assert "split=sb1000" in folders and "split=1234" in folders
    SN.write_split_snapshot(df.limit(0), out_dir, "r", "20240305")
    assert SN.read_split_snapshot(spark, out_dir, "r", "20240305").count() == 0


def test_case_tables_fail_on_any_bad_table(spark, data_root, out_dir):
    import shutil
    for name in ("cases", "case_info"):
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", f"{out_dir}/{name}.parquet")
    spark.createDataFrame([("1", "Igang")], "case_id string, status string").write.parquet(f"{out_dir}/tasks.parquet")
    with pytest.raises(SchemaMismatch, match="tasks"):
        read_case_tables(spark, out_dir)
    assert set(read_case_tables(spark, out_dir, ("cases", "case_info"))) == {"cases", "case_info"}
