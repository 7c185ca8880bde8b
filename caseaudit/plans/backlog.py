"""The backlog reports.

Every report starts from the **eligible** case keys: some ``cases`` row passes
the exclusion rules and some ``case_info`` row is still open (NULL
``closed_date``).  The two rows are judged separately, so a case with a second,
closed state row or a closed detail row beside an open one still qualifies.

Per eligible key, ``backlog_status`` counts the case's tasks and decides
report membership:

* ``time_registration_only`` -- an undated task exists, a task is in progress,
  and every task in progress is time registration;
* ``idle_or_deadline_only`` -- no undated task: no task at all, or every task
  is finished or has a deadline (a reading of a lost query, from its title);
* ``open_without_start`` -- some task is unfinished and has no start date (a
  reading of the same lost query, from its file name).

A report's rows are every pairing of a ``cases`` row and a ``case_info`` row
with a member key -- including rows that fail the rules or are closed --
shaped into the nine report columns and sorted.

Plan shape: eligibility and every task count come from one aggregation over
the rule-passing case rows, the open detail rows and the task rows, unioned
and grouped by ``case_id`` -- one shuffle, with partial aggregation before
it, so a case holding a large share of all tasks costs one row per input
partition.  Report rows semi-join the member keys (already hash-partitioned
on the key) to ``cases`` before the pairing join with ``case_info``, so the
multiplying join only sees member cases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseaudit.functions.dates import RUN_DATE_FORMAT, run_date_text
from caseaudit.functions.dates import to_day
from caseaudit.functions.tasks import (
    is_active, is_time_registration, is_undated, is_unfinished, is_unstarted)
from caseaudit.functions.text import trim_spaces
from caseaudit.operators.relations import SUMMARY_COUNTS
from caseaudit.operators.rules import DEFAULT_RULES, Rule, apply_rules, passes
from caseaudit.schemas import KEY, REPORT_COLUMNS

REPORTS = ("time_registration_only", "idle_or_deadline_only", "open_without_start")
MEMBERSHIP_FLAGS = tuple(f"in_{r}" for r in REPORTS)


def open_info(info: DataFrame) -> DataFrame:
    """Detail rows of cases that are still open."""
    return info.where(F.col("closed_date").isNull())


def eligible_cases(cases: DataFrame, info: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES,
                   case_sensitive: bool = False) -> DataFrame:
    """Distinct non-null keys with a rule-passing case row and an open detail row.

    The passing keys and the open keys are unioned and grouped once, so the
    test costs one shuffle of (pre-aggregated) keys rather than two plus a join.
    """
    passing = apply_rules(cases, rules, case_sensitive).select(KEY, F.lit(True).alias("_passing"))
    still_open = open_info(info).select(KEY, F.lit(False).alias("_passing"))
    keyed = passing.unionByName(still_open).where(F.col(KEY).isNotNull())
    return (keyed.groupBy(KEY)
            .agg(F.count_if(F.col("_passing")).alias("_p"), F.count_if(~F.col("_passing")).alias("_o"))
            .where((F.col("_p") > 0) & (F.col("_o") > 0))
            .select(KEY))


def membership_columns() -> dict[str, Column]:
    """Report membership, from the summary counts of one eligible key."""
    c = F.col
    return {
        "in_time_registration_only": (c("undated_tasks") > 0) & (c("active_tasks") > 0)
        & (c("active_tasks") == c("time_registration_tasks")),
        "in_idle_or_deadline_only": c("undated_tasks") == 0,
        "in_open_without_start": c("unstarted_tasks") > 0,
    }


def case_status(eligible: DataFrame, summary: DataFrame) -> DataFrame:
    """Per eligible key: the task counts (0 for a case without tasks) and the three membership flags."""
    joined = eligible.join(summary, KEY, "left").fillna(0, subset=list(SUMMARY_COUNTS))
    return joined.withColumns(membership_columns())


def backlog_status(cases: DataFrame, info: DataFrame, tasks: DataFrame,
                   rules: Sequence[Rule] = DEFAULT_RULES, case_sensitive: bool = False,
                   measures: Sequence[Column] = (), due: Column | None = None) -> DataFrame:
    """Per eligible key: task counts (0 without tasks) and the three membership flags.

    ``measures`` are further aggregates over the task column ``due``, as ``_due``.

    Planned as **one** aggregation: rule-passing case rows, open detail rows
    and all task rows are tagged with their source and task properties,
    unioned, and grouped by key once.  Eligibility (some passing case row and
    some open detail row) and every task count come out of that single
    shuffle; partial aggregation collapses each input partition's rows per
    key before it.  Equal to ``case_status(eligible_cases(...), task_summary(...))``.
    """
    tagged = _tagged_rows(cases, info, tasks, rules, case_sensitive, due)
    c = F.col
    per_key = tagged.groupBy(KEY).agg(
        F.count_if(c("_source") == 0).alias("_passing_rows"),
        F.count_if(c("_source") == 1).alias("_open_rows"),
        F.count_if(c("_source") == 2).alias("tasks"),
        F.count_if(c("_active")).alias("active_tasks"),
        F.count_if(c("_active") & c("_time_registration")).alias("time_registration_tasks"),
        F.count_if(c("_undated")).alias("undated_tasks"),
        F.count_if(c("_unstarted")).alias("unstarted_tasks"),
        F.count_if(c("_unfinished")).alias("unfinished_tasks"), *measures)
    eligible = per_key.where((c("_passing_rows") > 0) & (c("_open_rows") > 0))
    return eligible.drop("_passing_rows", "_open_rows").withColumns(membership_columns())


def _tagged_rows(cases, info, tasks, rules, case_sensitive, due=None) -> DataFrame:
    no_flag = F.lit(None).cast("boolean")
    flags = ("_active", "_time_registration", "_undated", "_unstarted", "_unfinished")
    passing = (apply_rules(cases, rules, case_sensitive).where(F.col(KEY).isNotNull())
               .select(KEY, F.lit(0).alias("_source"), *[no_flag.alias(f) for f in flags]))
    still_open = (open_info(info).where(F.col(KEY).isNotNull())
                  .select(KEY, F.lit(1).alias("_source"), *[no_flag.alias(f) for f in flags]))
    task_rows = tasks.where(F.col(KEY).isNotNull()).select(
        KEY, F.lit(2).alias("_source"),
        is_active(F.col("status"), case_sensitive).alias("_active"),
        F.coalesce(is_time_registration(F.col("title"), case_sensitive), F.lit(False)).alias("_time_registration"),
        is_undated().alias("_undated"),
        is_unstarted().alias("_unstarted"),
        is_unfinished().alias("_unfinished"), *([] if due is None else [due.alias("_due")]))
    return passing.unionByName(still_open).unionByName(task_rows, allowMissingColumns=True)


def report_keys(status: DataFrame, report: str) -> DataFrame:
    """The keys of one report, from ``case_status``."""
    if report not in REPORTS:
        raise ValueError(f"unknown report {report!r}; expected one of {REPORTS}")
    return status.where(F.col(f"in_{report}")).select(KEY)


def project_report(pairs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The nine report columns: text trimmed of U+0020 spaces, dates cut to the day.

    Columns named in ``carry`` follow the nine unchanged.
    """
    c = F.col
    return pairs.select(
        trim_spaces(c("case_no")).alias("case_no"),
        to_day(c("case_date")).alias("case_date"),
        to_day(c("decision_date")).alias("decision_date"),
        to_day(c("closed_date")).alias("closed_date"),
        trim_spaces(c("address")).alias("address"),
        trim_spaces(c("title")).alias("title"),
        trim_spaces(c("case_type")).alias("case_type"),
        trim_spaces(c("worker")).alias("worker"),
        trim_spaces(c("state")).alias("state"),
        *[c(name) for name in carry],
    )


# The report's column headings as the case workers know them (Danish), by column.
DANISH_HEADINGS = {
    "case_no": "Sagsnummer",
    "case_date": "Sagsdato",
    "decision_date": "Afgørelsesdato",
    "closed_date": "Afslutningsdato",
    "address": "Sagsadresse",
    "title": "Sagsoverskrift",
    "case_type": "Sagsart",
    "worker": "Sagsbehandler",
    "state": "Tilstand",
}


def with_headings(report: DataFrame, headings: dict[str, str] = DANISH_HEADINGS) -> DataFrame:
    """Rename report columns to display headings; columns without a heading keep their name."""
    return report.withColumnsRenamed({c: h for c, h in headings.items() if c in report.columns})


def report_pairs(cases: DataFrame, info: DataFrame, keys: DataFrame) -> DataFrame:
    """Every pairing of a case row and a detail row whose key is in ``keys``.

    The keys first cut ``cases`` down with a semi join; the pairing join then
    takes ``case_info`` as it is, so the key computation is planned once.
    """
    member_cases = cases.join(keys, KEY, "left_semi")
    return member_cases.join(info, KEY, "inner")


def report_rows(cases: DataFrame, info: DataFrame, keys: DataFrame) -> DataFrame:
    """The report rows for the given keys, unsorted."""
    return project_report(report_pairs(cases, info, keys))


def sort_report(report: DataFrame, collation: str | None = None) -> DataFrame:
    """Sort by case number, ties broken by the other columns in output order, NULLs first.

    Text sorts by code point by default.  With ``collation`` (such as ``"da"``
    for Danish alphabet rules), text first sorts under that collation, and rows
    that still tie are ordered by code point.
    """
    dates = {"case_date", "decision_date", "closed_date"}
    primary = []
    for name in REPORT_COLUMNS:
        col = F.col(name)
        if collation is not None and name not in dates:
            col = F.collate(col, collation)
        primary.append(col.asc_nulls_first())
    if collation is not None:
        primary += [F.col(n).asc_nulls_first() for n in REPORT_COLUMNS if n not in dates]
    return report.orderBy(*primary)


def backlog_report(cases: DataFrame, info: DataFrame, tasks: DataFrame, report: str,
                   rules: Sequence[Rule] = DEFAULT_RULES, case_sensitive: bool = False,
                   collation: str | None = None) -> DataFrame:
    """One backlog report, sorted."""
    status = backlog_status(cases, info, tasks, rules, case_sensitive)
    return sort_report(report_rows(cases, info, report_keys(status, report)), collation)


def time_registration_only(cases, info, tasks, rules=DEFAULT_RULES, case_sensitive=False,
                           collation=None) -> DataFrame:
    """Open, non-excluded cases whose tasks in progress are all time registration.

    Such a case also needs an undated task (neither finished nor time-limited),
    which may be a different task with any status or title.  A task with a
    NULL title is not time registration, and a case without a task in
    progress does not qualify.
    """
    return backlog_report(cases, info, tasks, "time_registration_only", rules, case_sensitive, collation)


def idle_or_deadline_only(cases, info, tasks, rules=DEFAULT_RULES, case_sensitive=False) -> DataFrame:
    """Open, non-excluded cases with no activity or only time-limited activities.

    Read as: no undated task, so no task at all, or every task is finished or
    has a deadline.  Inferred from the report title; the source query is lost.
    """
    return backlog_report(cases, info, tasks, "idle_or_deadline_only", rules, case_sensitive)


def open_without_start(cases, info, tasks, rules=DEFAULT_RULES, case_sensitive=False) -> DataFrame:
    """Open, non-excluded cases with an unfinished task that has no start date.

    Inferred from the lost query's file name; status, title and deadline of
    the task play no part.
    """
    return backlog_report(cases, info, tasks, "open_without_start", rules, case_sensitive)


def report_membership(status: DataFrame) -> DataFrame:
    """Per eligible key, which of the three reports it falls in."""
    return status.select(KEY, *MEMBERSHIP_FLAGS)


def idle_cases(status: DataFrame) -> DataFrame:
    """Eligible keys with no unfinished task (none at all, or all finished), with their task count."""
    return status.where(F.col("unfinished_tasks") == 0).select(KEY, "tasks")


def deadline_only_cases(status: DataFrame) -> DataFrame:
    """Eligible keys with unfinished tasks, every one of which has a deadline."""
    return (status.where((F.col("unfinished_tasks") > 0) & (F.col("undated_tasks") == 0))
            .select(KEY, "unfinished_tasks"))


def overdue_cases(cases: DataFrame, info: DataFrame, tasks: DataFrame, run_date=None,
                  rules: Sequence[Rule] = DEFAULT_RULES, case_sensitive: bool = False) -> DataFrame:
    """Eligible keys with unfinished tasks due before ``run_date`` (today by default).

    ``days_overdue`` counts from the earliest such deadline; ``deadline_only``
    marks the keys of ``deadline_only_cases``.
    """
    day = F.to_date(run_date_text(run_date), RUN_DATE_FORMAT)
    due = F.col("due_date").cast("date")
    overdue = F.when(is_unfinished() & (due < day), due)
    status = backlog_status(cases, info, tasks, rules, case_sensitive, due=overdue, measures=[
        F.count("_due").alias("overdue_tasks"), F.min("_due").alias("first_due_date")])
    return status.where("overdue_tasks > 0").select(
        KEY, "overdue_tasks", "first_due_date", F.datediff(day, "first_due_date").alias("days_overdue"),
        (F.col("undated_tasks") == 0).alias("deadline_only"))


def childless_cases(status: DataFrame) -> DataFrame:
    """Eligible keys without any task row."""
    return status.where(F.col("tasks") == 0).select(KEY)


def no_active_task_cases(status: DataFrame) -> DataFrame:
    """Eligible keys with nothing in progress ("none of the tasks match"), with their task count."""
    return status.where(F.col("active_tasks") == 0).select(KEY, "tasks")


def unstarted_open_tasks(tasks: DataFrame, eligible: DataFrame) -> DataFrame:
    """Unfinished, never-started task rows on eligible cases; each task once.

    The keys get a shuffle of their own: adaptive execution splits a case
    with a large share of the tasks only if both sides come from one.
    """
    spread = int(tasks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tasks.where(is_unstarted()).join(eligible.repartition(spread), KEY, "left_semi")


def _group_counts(owners: DataFrame, group: str, status: DataFrame) -> DataFrame:
    """Distinct eligible keys per group, and how many are in each report.

    ``owners`` holds (group, key) pairs.  Pairs are made distinct first (a
    shuffle on both columns, so a group holding a third of all keys is spread
    over many tasks); counting per group is then a partial aggregation.
    """
    pairs = owners.select(group, KEY).distinct().join(status.select(KEY, *MEMBERSHIP_FLAGS), KEY)
    return pairs.groupBy(group).agg(
        F.count(F.lit(1)).alias("eligible_cases"),
        *[F.count_if(F.col(f"in_{r}")).alias(r) for r in REPORTS])


def backlog_by_worker(cases: DataFrame, status: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES,
                      case_sensitive: bool = False) -> DataFrame:
    """Per case worker (trimmed, case kept): eligible keys and report keys.

    A key belongs to the worker of each of its rule-passing case rows, so a
    case with two passing workers counts under both.
    """
    owners = apply_rules(cases, rules, case_sensitive).select(
        trim_spaces(F.col("worker")).alias("worker"), KEY)
    return _group_counts(owners, "worker", status)


def backlog_by_case_type(info: DataFrame, status: DataFrame) -> DataFrame:
    """Per kind of case (trimmed, case kept; NULL and '' are groups): eligible and report keys.

    A key belongs to the case type of each of its open detail rows.
    """
    owners = open_info(info).select(trim_spaces(F.col("case_type")).alias("case_type"), KEY)
    return _group_counts(owners, "case_type", status)


def stalled_case_age(cases: DataFrame, info: DataFrame, tasks: DataFrame, run_date=None,
                     rules: Sequence[Rule] = DEFAULT_RULES, case_sensitive: bool = False) -> DataFrame:
    """How long each eligible case has been quiet, as of ``run_date`` (today by default).

    ``last_activity`` is the latest task start or finish on or before the run
    date (planned starts and deadlines after it do not count); ``quiet_since``
    falls back to the earliest registration date among the case's rows when
    no task has any activity yet; ``quiet_days`` counts whole days from that
    moment's date to the run date.  Cases registered after the run date are
    left out.  Like ``backlog_status`` it is one
    aggregation: case rows (flagged when they pass the rules), open detail
    rows and task moments are unioned and grouped by key once.
    """
    day = F.to_date(run_date_text(run_date), RUN_DATE_FORMAT)
    cutoff = F.date_add(day, 1).cast("timestamp_ntz")
    c = F.col
    none_ts = F.lit(None).cast("timestamp_ntz")
    passing = F.coalesce(passes(rules, case_sensitive), F.lit(False))
    case_rows = cases.select(KEY, passing.alias("_passing"), F.lit(False).alias("_open"),
                             c("case_date").alias("_registered"), none_ts.alias("_moment"))
    open_rows = open_info(info).select(KEY, F.lit(False).alias("_passing"), F.lit(True).alias("_open"),
                                       none_ts.alias("_registered"), none_ts.alias("_moment"))
    moments = F.greatest(F.when(c("finished_date") < cutoff, c("finished_date")),
                         F.when(c("start_date") < cutoff, c("start_date")))
    task_rows = tasks.select(KEY, F.lit(False).alias("_passing"), F.lit(False).alias("_open"),
                             none_ts.alias("_registered"), moments.alias("_moment"))
    per_key = (case_rows.unionByName(open_rows).unionByName(task_rows).where(c(KEY).isNotNull())
               .groupBy(KEY)
               .agg(F.count_if(c("_passing")).alias("_p"), F.count_if(c("_open")).alias("_o"),
                    F.max("_moment").alias("last_activity"), F.min("_registered").alias("_registered")))
    quiet_since = F.coalesce(c("last_activity"), c("_registered"))
    known = c("_registered").isNull() | (c("_registered") < cutoff)
    return (per_key.where((c("_p") > 0) & (c("_o") > 0) & known)
            .select(KEY, "last_activity", quiet_since.alias("quiet_since"),
                    F.datediff(day, quiet_since.cast("date")).alias("quiet_days")))
