"""Hand-worked backlog cases: one case per id, each a small change from a default case.

Every case starts from one case row, one open detail row and one task in
progress titled time registration with a start date and no other dates.
The expected numbers are report rows for that case in the flagship report,
the flagship report with case-sensitive text, and the two readings of the
lost report query.
"""

import datetime as dt

import pytest

from caseaudit.plans import backlog as B
from caseaudit.schemas import CASE_INFO, CASES, TASKS

# All case, detail and task rows below are made up for the test.
TS = dt.datetime(2024, 3, 5, 14, 30)

# id: (flagship, flagship case-sensitive, idle_or_deadline_only, open_without_start)
EXPECTED = {
    1: (1, 1, 0, 0), 2: (1, 1, 0, 0), 3: (0, 0, 0, 0), 4: (0, 0, 0, 0), 5: (1, 1, 0, 0),
    6: (0, 0, 1, 0), 7: (0, 0, 0, 0), 8: (0, 0, 1, 0), 9: (1, 1, 0, 0), 10: (0, 0, 1, 0),
    11: (1, 1, 0, 0), 12: (0, 0, 0, 0), 13: (0, 0, 0, 0), 14: (0, 0, 0, 0), 15: (0, 0, 0, 0),
    16: (0, 0, 0, 0), 17: (0, 0, 0, 0), 18: (0, 0, 0, 0), 19: (1, 1, 0, 0), 20: (1, 1, 0, 0),
    21: (0, 1, 0, 0), 22: (1, 0, 0, 0), 23: (0, 0, 0, 0), 24: (0, 0, 0, 0), 25: (0, 0, 0, 0),
    26: (0, 0, 0, 0), 27: (2, 2, 0, 0), 28: (2, 2, 0, 0), 29: (1, 1, 0, 1), 30: (2, 2, 0, 0),
}


def _case(i, **change):
    row = dict(case_id=str(i), case_no=f"S2024-{i}", case_date=TS, title="Carport",
               state="Oplyst", worker="Worker A")
    row.update(change)
    return row


def _info(i, **change):
    row = dict(case_id=str(i), decision_date=TS, closed_date=None, address=" Åvej 1 ", case_type="Byg")
    row.update(change)
    return row


def _task(i, **change):
    row = dict(case_id=str(i), status="Igang", title="Tidsregistrering", finished_date=None,
               due_date=None, start_date=TS)
    row.update(change)
    return row


def edge_tables():
    cases, infos, tasks = [], [], []
    for i in range(1, 31):
        c, inf, t = [_case(i)], [_info(i)], [_task(i)]
        if i == 2:
            t = [_task(i, status="I gang")]
        elif i == 3:
            t.append(_task(i, title="Tilsyn"))
        elif i == 4:
            t.append(_task(i, title=None))
        elif i == 5:
            t.append(_task(i, status="Planlagt", title="Tilsyn"))
        elif i == 6:
            t = []
        elif i == 7:
            t = [_task(i, status="Planlagt")]
        elif i == 8:
            t = [_task(i, due_date=TS)]
        elif i == 9:
            t = [_task(i, due_date=TS), _task(i, status="Planlagt", title="Tilsyn")]
        elif i == 10:
            t = [_task(i, finished_date=TS)]
        elif i == 11:
            t = [_task(i), _task(i), _task(i)]
        elif i == 12:
            c = [_case(i, state="Afsluttet")]
        elif i == 13:
            c = [_case(i, state="Afsluttet ")]
        elif i == 14:
            c = [_case(i, state=None)]
        elif i == 15:
            c = [_case(i, worker=None)]
        elif i == 16:
            c = [_case(i, worker="Excluded Worker")]
        elif i == 17:
            c = [_case(i, title=None)]
        elif i == 18:
            c = [_case(i, title="TEST a")]
        elif i == 19:
            c = [_case(i, title=" TEST a")]
        elif i == 20:
            c = [_case(i, title="TESTAMENTE")]
        elif i == 21:
            c = [_case(i, title="Aktindsigt")]
        elif i == 22:
            t = [_task(i, title="tidsreg.")]
        elif i == 23:
            c = [_case(i, case_no="S2023-245731")]
        elif i == 24:
            c = [_case(i, title="Dummy case 1")]
        elif i == 25:
            inf = []
        elif i == 26:
            inf = [_info(i, closed_date=TS)]
        elif i == 27:
            inf = [_info(i), _info(i, closed_date=TS)]
        elif i == 28:
            c = [_case(i), _case(i)]
        elif i == 29:
            t = [_task(i, start_date=None)]
        elif i == 30:
            c = [_case(i), _case(i, state="Afsluttet")]
        cases += c
        infos += inf
        tasks += t
    return cases, infos, tasks


@pytest.fixture(scope="module")
def tables(spark):
    cases, infos, tasks = edge_tables()
    return (spark.createDataFrame(cases, CASES), spark.createDataFrame(infos, CASE_INFO),
            spark.createDataFrame(tasks, TASKS))


def _by_id(report_df, cases_rows):
    """Report rows per case id, found through the case number of each row."""
    ids = {}
    for c in cases_rows:
        ids.setdefault(c["case_no"].strip(), int(c["case_id"]))
    out = {}
    for row in report_df.collect():
        i = ids[row["case_no"]]
        out[i] = out.get(i, 0) + 1
    return out


@pytest.mark.parametrize("column,report,case_sensitive", [
    (0, "time_registration_only", False),
    (1, "time_registration_only", True),
    (2, "idle_or_deadline_only", False),
    (3, "open_without_start", False),
])
def test_edge_cases(spark, tables, column, report, case_sensitive):
    cases, info, tasks = tables
    got = _by_id(B.backlog_report(cases, info, tasks, report, case_sensitive=case_sensitive),
                 edge_tables()[0])
    expected = {i: v[column] for i, v in EXPECTED.items() if v[column]}
    assert got == expected


def test_totals_match_hand_count():
    assert [sum(v[k] for v in EXPECTED.values()) for k in range(4)] == [15, 15, 3, 1]


def test_flagship_and_idle_never_share_a_case(spark, tables):
    cases, info, tasks = tables
    status = B.backlog_status(cases, info, tasks)
    both = status.where("in_time_registration_only AND in_idle_or_deadline_only")
    assert both.count() == 0


def test_report_rows_are_trimmed_and_cut_to_the_day(spark, tables):
    cases, info, tasks = tables
    row = B.time_registration_only(cases, info, tasks).where("case_no = 'S2024-1'").first()
    assert row["address"] == "Åvej 1"
    assert row["case_date"] == dt.date(2024, 3, 5)
    assert row["decision_date"] == dt.date(2024, 3, 5)
    assert row["closed_date"] is None
