"""Jobs without an exact SQL statement: estimates against exact answers, Danish order."""

import datetime as dt

import duckdb
import pytest

from caseaudit import jobs
from caseaudit.plans.backlog import sort_report
from caseaudit.schemas import REPORT


def _duck(folder):
    con = duckdb.connect()
    for t in ("cases", "case_info", "tasks"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_task_quantiles_within_rank_tolerance(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    counts = sorted(r[0] for r in _duck(tables).execute(
        "SELECT COUNT(*) FROM tasks WHERE case_id IS NOT NULL GROUP BY case_id").fetchall())
    n = len(counts)
    got = {r["q"]: r["tasks"] for r in jobs.approx_tasks_per_case_quantiles(spark, tables).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, value in got.items():
        ranks = [i + 1 for i, c in enumerate(counts) if c == value]
        assert ranks, f"{value} is not a tasks-per-case value"
        target = q * n
        assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_workers_within_five_percent(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exact = dict(_duck(tables).execute("""
        SELECT trim(i.case_type, ' '), COUNT(DISTINCT trim(c.worker, ' '))
        FROM cases c JOIN case_info i ON i.case_id = c.case_id
        GROUP BY trim(i.case_type, ' ')""").fetchall())
    got = {r["case_type"]: r["workers"] for r in jobs.approx_distinct_workers_by_case_type(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_danish_order_keeps_case_and_accent_variants_together(spark):
    words = ["b", "A", "å", "a", "B", "æ", "z", "Å", "ø", "á"]
    rows = [(w, None, None, None, None, None, None, None, None) for w in words]
    got = [r[0] for r in sort_report(spark.createDataFrame(rows, REPORT), collation="da").collect()]
    position = {w: i for i, w in enumerate(got)}
    assert position["z"] < position["æ"] < position["ø"] < position["å"]
    a_group = sorted(position[w] for w in ("a", "A", "á"))
    assert a_group == list(range(a_group[0], a_group[0] + 3))
    assert abs(position["b"] - position["B"]) == 1
    assert abs(position["å"] - position["Å"]) == 1


def test_danish_ties_fall_back_to_binary_order(spark):
    rows = [("S-1", dt.date(2024, 3, 5), None, None, a, None, None, None, None) for a in ("b", "B", "a")]
    got = [r["address"] for r in sort_report(spark.createDataFrame(rows, REPORT), collation="da").collect()]
    assert got.index("a") < got.index("b") and got.index("a") < got.index("B")


def test_danish_job_returns_the_flagship_rows(spark, data_root):
    tables = f"{data_root}/sf0.001"
    danish = jobs.sort_report_danish(spark, tables).collect()
    binary = jobs.time_registration_only(spark, tables).collect()
    assert sorted(map(tuple, danish), key=repr) == sorted(map(tuple, binary), key=repr)
