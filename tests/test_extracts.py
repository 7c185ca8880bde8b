"""Dated extracts of the case tables."""

import pytest

from caseaudit.plans.batch import run_reports
from caseaudit.schemas import CASES
from caseaudit.sources.extracts import extract_counts, write_extract
from caseaudit.sources.tables import SchemaMismatch, read_case_tables
from tests.conftest import bag


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_case_tables(spark, f"{data_root}/odd")


def test_reports_on_the_extract_equal_those_on_the_source(spark, tables, out_dir):
    extract = read_case_tables(spark, write_extract(spark, tables, out_dir, "2024-03-05"))
    for name, table in tables.items():
        assert extract[name].schema == table.schema and bag(extract[name].collect()) == bag(table.collect())
    counts = [run_reports(spark, *t.values(), f"{out_dir}/{n}", "2024-03-05").collect()
              for n, t in enumerate((tables, extract))]
    assert counts[0] == counts[1]


def test_a_same_day_extract_is_replaced_wholly(spark, tables, out_dir):
    write_extract(spark, tables, out_dir, "2024-03-05")
    other = write_extract(spark, tables, out_dir, "2024-03-06")
    path = write_extract(spark, tables | {"tasks": tables["tasks"].limit(0)}, out_dir, "2024-03-05")
    rows = {r.table_name: r.rows for r in extract_counts(spark, path).collect()}
    assert rows == {"cases": tables["cases"].count(), "case_info": tables["case_info"].count(), "tasks": 0}
    assert extract_counts(spark, other).where("table_name = 'tasks'").first().rows == tables["tasks"].count()


def test_a_stopped_extract_is_refused(spark, tables, out_dir):
    path = write_extract(spark, tables, out_dir, "2024-03-05")
    failing = tables["tasks"].where("raise_error('stopped') IS NULL")
    with pytest.raises(Exception, match="stopped"):
        write_extract(spark, tables | {"tasks": failing}, out_dir, "2024-03-05")
    with pytest.raises(ValueError, match="not complete"):
        extract_counts(spark, path)


def test_a_wrong_column_fails_before_anything_is_written(spark, tables, out_dir):
    wrong = spark.createDataFrame([], CASES).selectExpr("*", "1 AS extra").drop("state")
    with pytest.raises(SchemaMismatch, match="state"):
        write_extract(spark, tables | {"cases": wrong}, f"{out_dir}/new", "2024-03-05")
    with pytest.raises(Exception):
        spark.read.parquet(f"{out_dir}/new/run_date=20240305/row_counts")
