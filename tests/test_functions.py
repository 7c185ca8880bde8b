"""Scalar expressions and profiles on small rows built here, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from caseaudit.functions import dates as D
from caseaudit.functions.tasks import is_active, is_time_registration, time_registration_flag
from caseaudit.functions.text import rendered_length, trim_spaces
from caseaudit.operators.profile import column_display_width, column_max_length, profile_table
from caseaudit.plans.backlog import sort_report
from caseaudit.schemas import REPORT

# Values below are made up for the tests.


def test_trim_strips_only_spaces(spark):
    df = spark.createDataFrame([(" \ta\t ",), ("   ",), (None,), (" x ",), ("a  b ",)], "s string")
    got = [r[0] for r in df.select(trim_spaces(F.col("s"))).collect()]
    assert got == ["\ta\t", "", None, " x ", "a  b"]


def test_trim_is_idempotent(spark):
    df = spark.createDataFrame([("  x ",), (" \t y",)], "s string")
    once = df.select(trim_spaces(F.col("s")).alias("s"))
    twice = once.select(trim_spaces(F.col("s")).alias("s"))
    assert once.collect() == twice.collect()


def test_coerce_datetime_text(spark):
    values = ["2024-03-05", "2024-03-05 14:30:00", "2024-02-31", "ukendt", "", None, "05-03-2024",
              "0001-01-01", "2024"]
    df = spark.createDataFrame([(v,) for v in values], "case_date string")
    got = [r[0] for r in D.coerce_datetime(df).collect()]
    assert got == [dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 5, 14, 30), None, None, None, None,
                   None, dt.datetime(1, 1, 1), None]
    assert D.coerce_datetime(df).schema["case_date"].dataType.typeName() == "timestamp_ntz"


def test_coerce_datetime_with_format(spark):
    df = spark.createDataFrame([("05-03-2024",), ("31-02-2024",)], "case_date string")
    got = [r[0] for r in D.coerce_datetime(df, fmt="dd-MM-yyyy").collect()]
    assert got == [dt.datetime(2024, 3, 5), None]


def test_coerce_datetime_dates_and_missing_column(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 5), "x")], "case_date date, other string")
    assert D.coerce_datetime(df).first()[0] == dt.datetime(2024, 3, 5)
    without = spark.createDataFrame([("x",)], "other string")
    assert D.coerce_datetime(without).collect() == without.collect()
    assert D.coerce_datetime(without).columns == ["other"]


def test_format_and_stamp(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 5), None)], "case_date date, closed_date date")
    row = D.stamp_run_date(D.format_dates(df), dt.date(2024, 3, 5)).first()
    assert (row["case_date"], row["closed_date"], row["run_date"]) == ("05-03-2024", None, "20240305")
    assert D.run_date_label("2024-03-05") == D.run_date_label("20240305") == "20240305"


def test_stamp_defaults_to_today(spark):
    df = spark.createDataFrame([(1,)], "x int")
    today = df.select(F.date_format(F.current_date(), "yyyyMMdd")).first()[0]
    assert D.stamp_run_date(df).first()["run_date"] == today


def test_cast_keeps_the_stored_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 23, 59, 59),), (dt.datetime(1900, 1, 1),)],
                               "t timestamp_ntz")
    assert [r[0] for r in df.select(D.to_day(F.col("t"))).collect()] == [dt.date(2024, 3, 5), dt.date(1900, 1, 1)]


def test_rendered_length_counts_code_points(spark):
    df = spark.createDataFrame([("Åvej 1",), ("å",), (None,), ("  ",)], "s string")
    assert [r[0] for r in df.select(rendered_length(F.col("s"))).collect()] == [6, 2, None, 2]


def test_active_status_spellings(spark):
    values = ["Igang", "I gang", "IGANG", "Igang ", " I gang", "I  gang", None, "Igang ", "igang"]
    df = spark.createDataFrame([(v,) for v in values], "status string")
    got = [r[0] for r in df.select(is_active(F.col("status"))).collect()]
    assert got == [True, True, True, True, False, False, False, False, True]
    cs = [r[0] for r in df.select(is_active(F.col("status"), case_sensitive=True)).collect()]
    assert cs == [True, True, False, True, False, False, False, False, False]


def test_time_registration_titles(spark):
    values = ["Tidsregistrering", "TIDSREGISTRERING", "Intern tidsreg.", "Tids-registrering",
              "Tids­registrering", None, "Tidsregistering"]
    df = spark.createDataFrame([(v,) for v in values], "title string")
    got = df.select(is_time_registration(F.col("title")).alias("m"),
                    time_registration_flag(F.col("title")).alias("f")).collect()
    assert [r["m"] for r in got] == [True, True, True, False, False, None, True]
    assert [r["f"] for r in got] == [1, 1, 1, 0, 0, 0, 1]


def test_max_length_and_width(spark):
    df = spark.createDataFrame([("Carport",), (None,)], "title string")
    assert column_max_length(df).collect()[0]["max_length"] == 7
    assert column_display_width(df).first()["width"] == 9
    empty = df.limit(0)
    row = column_display_width(empty).first()
    assert (row["max_length"], row["width"]) == (None, 7)


def test_max_length_of_dates_and_report_order(spark):
    df = spark.createDataFrame([], REPORT)
    got = column_max_length(df)
    assert [r["column_name"] for r in got.collect()] == list(REPORT.fieldNames())
    one = spark.createDataFrame([("S-1", dt.date(2024, 3, 5), None, None, "a", "b", "c", "d", "e")], REPORT)
    assert column_max_length(one).collect()[1]["max_length"] == 10


def test_profile_table(spark):
    df = spark.createDataFrame(
        [("a", dt.datetime(2024, 3, 5, 14, 30, 0, 120000)), ("a", None), (None, dt.datetime(2024, 3, 5))],
        "s string, t timestamp_ntz")
    rows = {r["column_name"]: r for r in profile_table(df).collect()}
    assert (rows["s"]["rows"], rows["s"]["nulls"], rows["s"]["distinct_values"], rows["s"]["max_length"]) == (3, 1, 1, 1)
    assert (rows["t"]["nulls"], rows["t"]["distinct_values"], rows["t"]["max_length"]) == (1, 2, 22)
    assert [r["column_name"] for r in profile_table(df).collect()] == ["s", "t"]


def _report(spark, numbers):
    rows = [(n, None, None, None, None, None, None, None, None) for n in numbers]
    return spark.createDataFrame(rows, REPORT)


def test_sort_by_code_point(spark):
    got = [r[0] for r in sort_report(_report(spark, ["S-9", "S-10", None])).collect()]
    assert got == [None, "S-10", "S-9"]
    got = [r[0] for r in sort_report(_report(spark, ["å", "z", "æ", "ø"])).collect()]
    assert got == ["z", "å", "æ", "ø"]


def test_sort_danish(spark):
    got = [r[0] for r in sort_report(_report(spark, ["å", "z", "æ", "ø"]), collation="da").collect()]
    assert got == ["z", "æ", "ø", "å"]


def test_sort_breaks_ties_on_later_columns(spark):
    rows = [("S-1", dt.date(2024, 3, 6), None, None, "b", None, None, None, None),
            ("S-1", dt.date(2024, 3, 5), None, None, "c", None, None, None, None),
            ("S-1", dt.date(2024, 3, 5), None, None, "a", None, None, None, None),
            ("S-1", None, None, None, "z", None, None, None, None)]
    got = [(r["case_date"], r["address"]) for r in sort_report(spark.createDataFrame(rows, REPORT)).collect()]
    assert got == [(None, "z"), (dt.date(2024, 3, 5), "a"), (dt.date(2024, 3, 5), "c"), (dt.date(2024, 3, 6), "b")]


def test_default_run_date_follows_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Pacific/Kiritimati", "Pacific/Pago_Pago"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            stamped = D.stamp_run_date(spark.range(1)).first()["run_date"]
            assert D.run_date_label(None, spark) == stamped
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_shuffle_partitions_follow_input_size(spark, data_root):
    from caseaudit.session import input_bytes, shuffle_partitions_for
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(10 * 2**40) == 40960
    assert shuffle_partitions_for(100 * 10**12) == 372_530
    size = input_bytes(spark, [f"{data_root}/sf0.001/tasks.parquet"])
    assert size > 0
