"""The change feed: current tasks over several runs, periods, and weekly activity as a stream."""

import datetime as dt

import pytest

from caseaudit import jobs
from caseaudit.plans import task_changes as C
from caseaudit.schemas import TASK_CHANGES
from caseaudit.sources.tables import read_case_tables
from caseaudit.streaming import case_activity as A
from tests.conftest import bag


def _at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def _change(n, task, case, day, operation="update", status="Igang", title="Tidsreg", delivered=None):
    changed = _at(day) if day else None
    return (n, _at(delivered or day or 1, 1), task, case, changed, operation, status, title, None, None, None)


# Made-up changes to a few tasks.
FEED = [
    _change(1, 1, "a", 2, "insert"),
    _change(2, 2, "a", 4, title="Tilsyn"),
    _change(3, 2, "a", 6, status="Afsluttet", title="Tilsyn"),
    _change(4, 1, "a", 9, "delete"),
    _change(5, 1, "a", 5, delivered=12),               # arrives after the deletion, a week and an hour late
    _change(6, 3, "b", 3, title=None),
    _change(7, 3, "b", 3, status="Planlagt"),          # the same moment: the later change counts
    _change(8, 3, "b", 3, title=None, delivered=8),    # change 6 delivered again
    _change(9, 4, "b", 7), _change(10, 4, "c", 8), _change(11, 4, None, 20),
    _change(12, None, "a", 3), _change(13, 5, "a", None),
    _change(14, 6, "d", 5), _change(15, 7, "d", 5, "insert"), _change(16, 6, "d", 6, status="Afsluttet"),
]


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(FEED, TASK_CHANGES)


def test_current_tasks(spark, feed, out_dir):
    version = C.apply_changes(feed, out_dir)
    rows = {r.task_id: (r.case_id, r.status, r.title) for r in C.read_version(spark, out_dir, version).collect()}
    assert rows == {2: ("a", "Afsluttet", "Tilsyn"), 3: ("b", "Planlagt", "Tidsreg"), 4: (None, "Igang", "Tidsreg"),
                    6: ("d", "Afsluttet", "Tidsreg"), 7: ("d", "Igang", "Tidsreg")}
    reasons = {r.change_id: r.reason for r in C.read_version(spark, out_dir, version, "unusable").collect()}
    assert reasons == {12: "task_id is NULL", 13: "changed_at is NULL"}


def test_several_runs_in_any_order_equal_one(spark, data_root, out_dir):
    changes = read_case_tables(spark, f"{data_root}/odd", ["task_changes"])["task_changes"]
    for part in (2, 0, 1, 0):
        version = C.apply_changes(changes.where(f"change_id % 3 = {part}"), f"{out_dir}/parts")
    assert version == 4
    whole = C.apply_changes(changes, f"{out_dir}/whole")
    assert bag(C.read_version(spark, f"{out_dir}/parts", 4).collect()) == bag(
        C.read_version(spark, f"{out_dir}/whole", whole).collect())


def test_a_stopped_run_is_done_again(spark, feed, out_dir):
    C.apply_changes(feed.where("change_id < 6"), out_dir)
    # A run stopped before its last table leaves these rows.
    feed.limit(2).write.parquet(f"{out_dir}/latest/version=2")
    assert C.current_version(spark, out_dir) == 1
    assert C.apply_changes(feed, out_dir) == 2
    assert C.read_version(spark, out_dir, 2).count() == 5


def test_periods(feed):
    got = {tuple(r) for r in C.time_registration_periods(feed).collect()}
    assert got == {("a", _at(2), _at(4)), ("a", _at(6), _at(9)), ("b", _at(7), _at(8)), ("c", _at(8), _at(20)),
                   ("d", _at(5), None)}
    assert C.time_registration_periods(feed.limit(0)).count() == 0


def test_stage_times(feed):
    got = {tuple(r) for r in C.stage_times(feed).collect()}
    assert got == {("igang", "deleted", 1, 168), ("igang", "afsluttet", 2, 24), ("igang", None, 2, 313),
                   ("afsluttet", None, 2, 337), ("planlagt", None, 1, 409), ("deleted", None, 1, 265)}


def test_activity_is_the_same_for_any_arrival_and_after_a_restart(spark, feed, out_dir):
    expected = {("a", _at(1).date(), 3, 1), ("a", _at(8).date(), 1, 1), ("b", _at(1).date(), 3, 2),
                ("c", _at(8).date(), 1, 1), ("d", _at(1).date(), 3, 3)}
    incoming, sink, checkpoint = (f"{out_dir}/{x}" for x in ("incoming", "sink", "checkpoint"))

    def run():
        A.start_case_activity(A.read_change_stream(spark, incoming + "/*", 1), sink, checkpoint).awaitTermination()

    for n, part in enumerate(("change_id > 7", "change_id < 4", "change_id BETWEEN 2 AND 7")):
        feed.where(part).coalesce(1).write.parquet(f"{incoming}/f{n}")
        if n:
            run()
    assert {tuple(r) for r in A.case_activity(spark, sink).collect()} == expected
    aside = {r.change_id: r.reason for r in A.changes_set_aside(spark, sink).collect()}
    assert aside == {5: "more than 7 days old", 11: "case_id is NULL", 12: "task_id is NULL", 13: "changed_at is NULL"}


def test_changes_in_time_by_their_own_moments(spark):
    def delivered(after):
        return (1, _at(10) + after, 1, "a", _at(10), "update", None, None, None, None, None)

    minute = dt.timedelta(minutes=1)
    cases = [(-minute, "dated after its delivery"), (0 * minute, None), (dt.timedelta(days=7), None),
             (dt.timedelta(days=7) + minute, "more than 7 days old")]
    rows = spark.createDataFrame([delivered(after) for after, _ in cases], TASK_CHANGES).coalesce(1)
    assert [r.reason for r in rows.select(A.set_aside_reason().alias("reason")).collect()] == [r for _, r in cases]


def test_the_jobs_read_an_empty_feed(spark, feed, out_dir):
    feed.limit(0).write.parquet(f"{out_dir}/task_changes.parquet")
    for job in (jobs.current_tasks, jobs.time_registration_periods, jobs.task_stage_times, jobs.stream_case_activity):
        assert job(spark, out_dir).count() == 0
