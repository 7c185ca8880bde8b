"""Days quiet per eligible case, against a brute-force count over the raw rows."""

import datetime as dt

import duckdb

from caseaudit import jobs
from caseaudit.plans.backlog import stalled_case_age
from caseaudit.schemas import CASE_INFO, CASES, TASKS
from tests.conftest import bag

RUN = dt.date(2024, 6, 30)

BRUTE_FORCE = """
WITH e AS (
  SELECT DISTINCT c.case_id FROM cases c
  WHERE c.case_id IS NOT NULL
    AND NOT (rtrim(lower(c.state), ' ') = 'afsluttet')
    AND NOT contains(lower(c.case_no), 'skabelon') AND NOT contains(lower(c.case_no), 's2023-24573')
    AND NOT contains(lower(c.title), 'meddelelser om arrangementer 2023')
    AND NOT starts_with(lower(c.title), 'testsag') AND NOT starts_with(lower(c.title), 'test -')
    AND NOT starts_with(lower(c.title), 'test ') AND NOT starts_with(lower(c.title), 'test,')
    AND NOT starts_with(lower(c.title), 'lokalplan x') AND NOT contains(lower(c.title), 'husnummerering')
    AND NOT contains(lower(c.title), 'filarkiv') AND NOT contains(lower(c.title), 'aktindsigt')
    AND NOT (rtrim(lower(c.title), ' ') IN ('dummy case 1', 'dummy case 2', 'dummy case 3', 'dummy case 4'))
    AND NOT starts_with(lower(c.title), 'bbr')
    AND NOT (rtrim(lower(c.worker), ' ') = 'excluded worker')
    AND c.case_id IN (SELECT case_id FROM case_info WHERE closed_date IS NULL)),
moments AS (
  SELECT case_id, finished_date AS m FROM tasks WHERE finished_date < TIMESTAMP '2024-07-01'
  UNION ALL
  SELECT case_id, start_date FROM tasks WHERE start_date < TIMESTAMP '2024-07-01'),
a AS (SELECT case_id, max(m) AS last_activity FROM moments GROUP BY case_id),
r AS (SELECT case_id, min(case_date) AS registered FROM cases GROUP BY case_id)
SELECT e.case_id, a.last_activity, coalesce(a.last_activity, r.registered) AS quiet_since,
       CAST(DATE '2024-06-30' - CAST(coalesce(a.last_activity, r.registered) AS DATE) AS INTEGER) AS quiet_days
FROM e LEFT JOIN a ON a.case_id = e.case_id LEFT JOIN r ON r.case_id = e.case_id
WHERE r.registered IS NULL OR r.registered < TIMESTAMP '2024-07-01'
"""


def test_stalled_case_age_matches_brute_force(spark, data_root):
    for folder in ("sf0.001", "odd"):
        tables = f"{data_root}/{folder}"
        con = duckdb.connect()
        for t in ("cases", "case_info", "tasks"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
        expected = bag(con.execute(BRUTE_FORCE).fetchall())
        got = bag(jobs.stalled_case_age(spark, tables, RUN).collect())
        assert got == expected, folder


def test_future_activity_does_not_count(spark):
    # Rows made up for the test.
    cases = spark.createDataFrame([("1", "S-1", dt.datetime(2020, 1, 1), "t", "s", "w"),
                                   ("1", "S-1", dt.datetime(2019, 1, 1), "t", "Afsluttet", "w")], CASES)
    info = spark.createDataFrame([("1", None, None, "a", "Byg")], CASE_INFO)
    tasks = spark.createDataFrame([
        ("1", "Igang", "x", None, dt.datetime(2030, 1, 1), dt.datetime(2031, 1, 1)),
        ("1", "Igang", "x", dt.datetime(2024, 6, 30, 23, 0), None, None)], TASKS)
    row = stalled_case_age(cases, info, tasks, RUN).first()
    assert row["last_activity"] == dt.datetime(2024, 6, 30, 23, 0) and row["quiet_days"] == 0
    row = stalled_case_age(cases, info, tasks.limit(0), RUN).first()
    assert row["last_activity"] is None and row["quiet_since"] == dt.datetime(2019, 1, 1)
