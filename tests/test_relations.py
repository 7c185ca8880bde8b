"""Some / none / all tests and the task summary against brute-force counts on built rows."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from caseaudit.functions.tasks import is_active, is_time_registration
from caseaudit.operators import relations as R
from caseaudit.schemas import CASES, TASKS
from tests.conftest import bag

TS = dt.datetime(2024, 3, 5)
# Rows made up for the test: repeated keys, a NULL key, NULL titles and statuses.
CASE_ROWS = [("A", "S-1", TS, "t", "s", "w"), ("A", "S-1", TS, "t", "s", "w"), ("B", "S-2", TS, "t", "s", "w"),
             ("C", "S-3", TS, "t", "s", "w"), (None, "S-4", TS, "t", "s", "w"), ("D", "S-5", TS, "t", "s", "w")]
TASK_ROWS = [("A", "Igang", "Tidsregistrering", None, None, TS), ("A", "Igang", "Tidsregistrering", None, None, TS),
             ("A", "Planlagt", "Tilsyn", TS, None, None), ("B", "I gang", None, None, TS, TS),
             ("B", "Igang", "Tidsreg", None, None, None), ("C", None, "Tidsregistrering", TS, None, None),
             (None, "Igang", "Tidsregistrering", None, None, None), ("E", "Igang", "Tilsyn", None, None, None)]


def _active(status):
    return status is not None and status.rstrip(" ").lower() in ("igang", "i gang")


def _tr(title):
    return title is not None and "tidsreg" in title.lower()


def test_task_summary_brute_force(spark):
    got = {r["case_id"]: tuple(r)[1:] for r in R.task_summary(spark.createDataFrame(TASK_ROWS, TASKS)).collect()}
    want = {}
    for key, status, title, finished, due, start in TASK_ROWS:
        if key is None:
            continue
        t = want.setdefault(key, [0] * 6)
        t[0] += 1
        t[1] += _active(status)
        t[2] += _active(status) and _tr(title)
        t[3] += finished is None and due is None
        t[4] += finished is None and start is None
        t[5] += finished is None
    assert got == {k: tuple(v) for k, v in want.items()}


def test_some_none_all(spark):
    cases = spark.createDataFrame(CASE_ROWS, CASES)
    tasks = spark.createDataFrame(TASK_ROWS, TASKS)
    active = is_active(F.col("status"))
    some = R.with_any(cases, tasks, active)
    none = R.with_none(cases, tasks, active)
    active_keys = {k for k, s, *_ in TASK_ROWS if k is not None and _active(s)}
    assert bag(some.collect()) == bag(r for r in CASE_ROWS if r[0] in active_keys)
    assert bag(none.collect()) == bag(r for r in CASE_ROWS if r[0] not in active_keys)
    every = {r["case_id"]: r["active_tasks"] for r in
             R.all_match(tasks, active, is_time_registration(F.col("title")), count_name="active_tasks").collect()}
    per_key = Counter()
    ok = {}
    for k, s, title, *_ in TASK_ROWS:
        if k is None or not _active(s):
            continue
        per_key[k] += 1
        ok[k] = ok.get(k, True) and _tr(title)
    assert every == {k: n for k, n in per_key.items() if ok[k]}


def test_count_matching_and_orphans(spark):
    cases = spark.createDataFrame(CASE_ROWS, CASES)
    tasks = spark.createDataFrame(TASK_ROWS, TASKS)
    got = {r["case_id"]: (r["tasks"], r["matching_tasks"]) for r in
           R.count_matching(tasks, is_time_registration(F.col("title"))).collect()}
    assert got == {"A": (3, 2), "B": (2, 1), "C": (1, 1), "E": (1, 0)}
    orphan_keys = sorted((r["case_id"] or "") for r in R.orphans(tasks, cases).collect())
    assert orphan_keys == ["", "E"]


def test_left_join_undated_brute_force(spark):
    cases = spark.createDataFrame(CASE_ROWS, CASES)
    tasks = spark.createDataFrame(TASK_ROWS, TASKS)
    got = bag(R.left_join_undated(cases, tasks).collect())
    want = []
    for c in CASE_ROWS:
        matches = [t for t in TASK_ROWS if c[0] is not None and t[0] == c[0]]
        if not matches:
            want.append(c + (None,) * 5)
        want += [c + t[1:] for t in matches if t[3] is None and t[4] is None]
    assert got == bag(want)
