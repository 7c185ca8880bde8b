"""Ready-made jobs: one per report, audit or operator check, over a folder of Parquet tables.

Each job takes a Spark session and the folder holding ``cases.parquet``,
``case_info.parquet``, ``tasks.parquet`` and ``audit_rules.parquet``, reads
the tables with their declared schemas and returns a lazy DataFrame; nothing
is collected.  Jobs that write (snapshots, streams) take an output folder,
by default a new folder under the cluster's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseaudit.functions import dates as D
from caseaudit.functions.dates import run_date_label
from caseaudit.functions.tasks import is_active, is_time_registration, time_registration_flag
from caseaudit.functions.text import rendered_length as _rendered_length
from caseaudit.functions.text import trim_spaces
from caseaudit.operators import profile as P
from caseaudit.operators import relations as R
from caseaudit.operators import rules as RU
from caseaudit.plans import addresses
from caseaudit.plans import audits as A
from caseaudit.plans import backlog as B
from caseaudit.plans import history, task_changes
from caseaudit.plans.batch import run_reports, run_stored_reports
from caseaudit.schemas import KEY, REPORT_COLUMNS, TABLES
from caseaudit.session import scratch_path
from caseaudit.sources.extracts import extract_counts, write_extract
from caseaudit.sources.snapshots import (
    read_csv_snapshot, read_snapshots, read_split_snapshot, write_csv_snapshot, write_snapshot,
    write_split_snapshot)
from caseaudit.sources.sqlfile import packaged_query, run_sql, run_sql_file
from caseaudit.sources.tables import read_case_tables, read_parquet
from caseaudit.streaming import case_activity
from caseaudit.streaming import task_stream as S


def _tables(spark: SparkSession, tables_dir: str, *names: str):
    t = read_case_tables(spark, tables_dir, names)
    return [t[n] for n in names]


def _status(spark, tables_dir, case_sensitive=False):
    cases, info, tasks = _tables(spark, tables_dir, "cases", "case_info", "tasks")
    return cases, info, tasks, B.backlog_status(cases, info, tasks, case_sensitive=case_sensitive)


def _report_rows(spark, tables_dir, report="time_registration_only", case_sensitive=False):
    cases, info, _, status = _status(spark, tables_dir, case_sensitive)
    return B.report_rows(cases, info, B.report_keys(status, report))


# --- reports -----------------------------------------------------------------

def time_registration_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: open, non-excluded cases whose tasks in progress are all time registration."""
    return B.sort_report(_report_rows(spark, tables_dir))


def time_registration_only_cs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report with every text comparison case-sensitive."""
    return B.sort_report(_report_rows(spark, tables_dir, case_sensitive=True))


def idle_or_deadline_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, non-excluded cases with no activity, or only time-limited activities."""
    return B.sort_report(_report_rows(spark, tables_dir, "idle_or_deadline_only"))


def open_without_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, non-excluded cases with an unfinished task that has no start date."""
    return B.sort_report(_report_rows(spark, tables_dir, "open_without_start"))


def sort_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report in case-number order, by code point."""
    return B.sort_report(_report_rows(spark, tables_dir))


def sort_report_danish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report in case-number order under Danish alphabet rules."""
    return B.sort_report(_report_rows(spark, tables_dir), collation="da")


def eligible_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys every backlog report starts from: not excluded and still open."""
    cases, info = _tables(spark, tables_dir, "cases", "case_info")
    return B.eligible_cases(cases, info)


def case_task_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case: all, active, time-registration, undated, unstarted and unfinished tasks."""
    (tasks,) = _tables(spark, tables_dir, "tasks")
    return R.task_summary(tasks)


def report_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per eligible case, which of the three backlog reports it falls in."""
    return B.report_membership(_status(spark, tables_dir)[3])


def idle_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible cases with no task, or every task finished."""
    return B.idle_cases(_status(spark, tables_dir)[3])


def deadline_only_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible cases whose unfinished tasks all have a deadline."""
    return B.deadline_only_cases(_status(spark, tables_dir)[3])


def childless_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible cases without any task row."""
    return B.childless_cases(_status(spark, tables_dir)[3])


def no_active_task_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible cases with nothing in progress."""
    return B.no_active_task_cases(_status(spark, tables_dir)[3])


def unstarted_open_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfinished tasks without a start date on eligible cases."""
    cases, info, tasks = _tables(spark, tables_dir, "cases", "case_info", "tasks")
    return B.unstarted_open_tasks(tasks, B.eligible_cases(cases, info))


def backlog_by_worker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case worker: eligible cases and cases in each report."""
    cases, _, _, status = _status(spark, tables_dir)
    return B.backlog_by_worker(cases, status)


def backlog_by_case_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kind of case: eligible cases and cases in each report."""
    _, info, _, status = _status(spark, tables_dir)
    return B.backlog_by_case_type(info, status)


# --- rules -------------------------------------------------------------------

def _cases(spark, tables_dir):
    return _tables(spark, tables_dir, "cases")[0]


def apply_exclusion_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case rows passing all fifteen exclusion rules."""
    return RU.apply_rules(_cases(spark, tables_dir))


def exclude_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drops closed cases and the four test-case titles."""
    rules = RU.select_rules(RU.DEFAULT_RULES, ["state", "title"], ["equals"])
    return RU.apply_rules(_cases(spark, tables_dir), rules)


def exclude_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drops cases whose case number or title contains an excluded text."""
    rules = RU.select_rules(RU.DEFAULT_RULES, ["case_no", "title"], ["contains"])
    return RU.apply_rules(_cases(spark, tables_dir), rules)


def exclude_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drops cases whose title starts with an excluded prefix."""
    rules = RU.select_rules(RU.DEFAULT_RULES, ["title"], ["starts_with"])
    return RU.apply_rules(_cases(spark, tables_dir), rules)


def exclude_worker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drops the excluded case worker's cases and unassigned cases."""
    rules = RU.select_rules(RU.DEFAULT_RULES, ["worker"], ["equals"])
    return RU.apply_rules(_cases(spark, tables_dir), rules)


def apply_rule_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case rows passing the rules in force in the audit_rules table."""
    base = tables_dir.rstrip("/")
    rule_table = read_parquet(spark, f"{base}/audit_rules.parquet", TABLES["audit_rules"])
    return RU.apply_rule_table(_cases(spark, tables_dir), rule_table)


def excluded_cases(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                   run_date=None) -> DataFrame:
    """Case rows the rules drop, with every reason, saved beside the reports and read back."""
    root = output_root or scratch_path(spark, "caseaudit-quarantine")
    run_date = run_date_label(run_date, spark)
    write_snapshot(RU.excluded_rows(_cases(spark, tables_dir)), root, "excluded_cases", run_date)
    schema = T.StructType(list(TABLES["cases"].fields)
                          + [T.StructField("reasons", T.ArrayType(T.StringType()))])
    return read_snapshots(spark, root, "excluded_cases", run_date, schema=schema).drop("run_date")


def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exclusion rule: matched rows, NULL rows and matched cases."""
    return RU.rule_hit_counts(_cases(spark, tables_dir))


def case_state_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw case states and whether the closed-state rule drops each."""
    return A.case_state_values(_cases(spark, tables_dir))


# --- tasks -------------------------------------------------------------------

def _tasks(spark, tables_dir):
    return _tables(spark, tables_dir, "tasks")[0]


def filter_active_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task rows in progress, under either spelling."""
    return R.active_tasks(_tasks(spark, tables_dir))


def filter_missing_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undated task rows: neither finished nor due."""
    return R.undated_tasks(_tasks(spark, tables_dir))


def match_substring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every task row, marked when its title is time registration."""
    return _tasks(spark, tables_dir).withColumn("is_time_registration", is_time_registration())


def flag_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every task row with a 1/0 time-registration flag."""
    return _tasks(spark, tables_dir).withColumn("time_registration_flag", time_registration_flag())


def count_active_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks in progress per case, for cases with at least one."""
    return (R.active_tasks(_tasks(spark, tables_dir)).where(F.col(KEY).isNotNull())
            .groupBy(KEY).agg(F.count(F.lit(1)).alias("active_tasks")))


def count_matching_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case: its tasks, and those in progress that are time registration."""
    return R.count_matching(_tasks(spark, tables_dir), is_active() & is_time_registration())


def all_tasks_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases with tasks in progress, every one of which is time registration."""
    return R.all_match(_tasks(spark, tables_dir), is_active(), is_time_registration(),
                       count_name="active_tasks")


def task_status_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw status spellings, their counts, and whether each is in progress."""
    return A.task_status_values(_tasks(spark, tables_dir))


def task_title_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw task titles, their counts, and whether each is time registration."""
    return A.task_title_values(_tasks(spark, tables_dir))


def approx_tasks_per_case_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated quantiles of tasks per case."""
    return A.approx_tasks_per_case_quantiles(_tasks(spark, tables_dir))


# --- joins -------------------------------------------------------------------

def join_case_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases with their detail rows; cases without details drop out."""
    cases, info = _tables(spark, tables_dir, "cases", "case_info")
    return R.join_case_info(cases, info)


def join_case_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per case row and task row of that case."""
    cases, tasks = _tables(spark, tables_dir, "cases", "tasks")
    return R.join_case_tasks(cases, tasks)


def left_join_undated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases with their undated tasks, or one empty task row when they have no task."""
    cases, tasks = _tables(spark, tables_dir, "cases", "tasks")
    return R.left_join_undated(cases, tasks)


def semi_join_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case rows with at least one task in progress, not multiplied."""
    cases, tasks = _tables(spark, tables_dir, "cases", "tasks")
    return R.with_any(cases, tasks, is_active())


def semi_join_grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case rows whose tasks in progress exist and are all time registration."""
    cases, tasks = _tables(spark, tables_dir, "cases", "tasks")
    keys = R.all_match(tasks, is_active(), is_time_registration()).select(KEY)
    return cases.join(keys, KEY, "left_semi")


def orphan_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task rows that belong to no known case."""
    cases, tasks = _tables(spark, tables_dir, "cases", "tasks")
    return A.orphan_tasks(tasks, cases)


def cases_without_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case rows without a detail row."""
    cases, info = _tables(spark, tables_dir, "cases", "case_info")
    return A.cases_without_info(cases, info)


def duplicate_case_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case keys on more than one case row."""
    return A.duplicate_case_rows(_cases(spark, tables_dir))


def conflicting_case_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases with more than one detail row."""
    (info,) = _tables(spark, tables_dir, "case_info")
    return A.conflicting_case_info(info)


def approx_distinct_workers_by_case_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct case workers per kind of case."""
    cases, info = _tables(spark, tables_dir, "cases", "case_info")
    return A.approx_distinct_workers_by_case_type(cases, info)


# --- shaping -----------------------------------------------------------------

def project_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every case/detail pair shaped into the nine report columns."""
    cases, info = _tables(spark, tables_dir, "cases", "case_info")
    return B.project_report(R.join_case_info(cases, info))


def trim_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case text columns without leading and trailing spaces."""
    c = F.col
    return _cases(spark, tables_dir).select(
        KEY, *[trim_spaces(c(n)).alias(n) for n in ("case_no", "title", "state", "worker")])


def cast_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three case dates cut to the day, per case/detail pair."""
    cases, info = _tables(spark, tables_dir, "cases", "case_info")
    return R.join_case_info(cases, info).select(
        KEY, *[D.to_day(F.col(n)).alias(n) for n in ("case_date", "decision_date", "closed_date")])


def rendered_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character counts of case values shown as text."""
    return _cases(spark, tables_dir).select(
        KEY, *[_rendered_length(F.col(n)).alias(f"{n}_length")
               for n in ("case_no", "title", "worker", "state")])


def coerce_datetime(spark: SparkSession, tables_dir: str, column: str = "case_date") -> DataFrame:
    """The flagship report with its case date as a timestamp."""
    return D.coerce_datetime(_report_rows(spark, tables_dir), column)


def format_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report with day-month-year date text."""
    return D.format_dates(_report_rows(spark, tables_dir))


def stamp_run_date(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """The flagship report with the run date on every row."""
    return D.stamp_run_date(_report_rows(spark, tables_dir), run_date)


def column_max_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest rendered value per column of the flagship report."""
    return P.column_max_length(_report_rows(spark, tables_dir), REPORT_COLUMNS)


def column_display_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display width per column of the flagship report."""
    return P.column_display_width(_report_rows(spark, tables_dir), REPORT_COLUMNS)


def profile_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values and longest value per cases column."""
    return P.profile_table(_cases(spark, tables_dir))


# --- sources and sinks -------------------------------------------------------

def scan_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tasks table read with its declared schema."""
    return read_parquet(spark, f"{tables_dir.rstrip('/')}/tasks.parquet", TABLES["tasks"])


def sql_file_report(spark: SparkSession, tables_dir: str, sql_path: str | None = None,
                    args: dict | None = None) -> DataFrame:
    """A report query stored as a Spark SQL file, run against the case tables."""
    cases, info, tasks = _tables(spark, tables_dir, "cases", "case_info", "tasks")
    tables = {"cases": cases, "case_info": info, "tasks": tasks}
    if sql_path is None:
        return run_sql(spark, packaged_query("time_registration_only"), tables, args)
    return run_sql_file(spark, sql_path, tables, args)


def report_snapshot(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                    run_date=None) -> DataFrame:
    """The flagship report saved as a dated snapshot and read back."""
    root = output_root or scratch_path(spark, "caseaudit-snapshots")
    run_date = run_date_label(run_date, spark)
    write_snapshot(time_registration_only(spark, tables_dir), root, "time_registration_only", run_date)
    return read_snapshots(spark, root, "time_registration_only", run_date).drop("run_date")


def report_csv_snapshot(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                        run_date=None) -> DataFrame:
    """The flagship report saved as UTF-8 text with a header and day-month-year dates, read back."""
    root = output_root or scratch_path(spark, "caseaudit-text")
    run_date = run_date_label(run_date, spark)
    write_csv_snapshot(time_registration_only(spark, tables_dir), root, "time_registration_only", run_date)
    return read_csv_snapshot(spark, root, "time_registration_only", run_date)


def report_batch(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                 run_date=None) -> DataFrame:
    """All three reports from one read of the tables, saved as dated snapshots; row counts."""
    cases, info, tasks = _tables(spark, tables_dir, "cases", "case_info", "tasks")
    root = output_root or scratch_path(spark, "caseaudit-reports")
    return run_reports(spark, cases, info, tasks, root, run_date)


# Reports whose SQL comes with the library.
PACKAGED_REPORTS = ("time_registration_only", "backlog_by_worker")


def stored_report_batch(spark: SparkSession, tables_dir: str, reports=None, output_root: str | None = None,
                        run_date=None) -> DataFrame:
    """Reports stored as (name, SQL file) pairs, each saved as a dated snapshot; rows and columns.

    Without ``reports``, those packaged with the library are run, from copies
    in the shared folder.
    """
    if reports is None:
        folder = scratch_path(spark, "caseaudit-stored-sql")
        reports = [(name, f"{folder}/{name}") for name in PACKAGED_REPORTS]
        for name, path in reports:
            spark.createDataFrame([(packaged_query(name),)], "value STRING").coalesce(1).write.text(path)
    cases, info, tasks = _tables(spark, tables_dir, "cases", "case_info", "tasks")
    root = output_root or scratch_path(spark, "caseaudit-stored-reports")
    return run_stored_reports(spark, {"cases": cases, "case_info": info, "tasks": tasks}, reports, root, run_date)


# --- streaming ---------------------------------------------------------------

# Files per micro-batch: bounded batches commit progress regularly, so a
# restart after a stop redoes at most one batch of a large backlog.
STREAM_FILES_PER_BATCH = 1000


def _run_summary_stream(spark: SparkSession, tables_dir: str, work: str | None) -> str:
    work = work or scratch_path(spark, "caseaudit-stream")
    scan_tables(spark, tables_dir)  # a stream takes its schema as declared, so the files are checked first
    # The pattern matches the table as one file and as a folder of part files.
    stream = S.read_task_stream(spark, f"{tables_dir.rstrip('/')}/tasks[.]parquet",
                                max_files_per_trigger=STREAM_FILES_PER_BATCH)
    query = S.start_task_summary(stream, f"{work}/summary", f"{work}/checkpoint")
    query.awaitTermination()
    return f"{work}/summary"


def stream_case_task_summary(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The per-case task summary maintained over a stream of task rows."""
    return S.current_task_summary(spark, _run_summary_stream(spark, tables_dir, work))


def stream_time_registration_only(spark: SparkSession, tables_dir: str,
                                  work: str | None = None) -> DataFrame:
    """The flagship report kept current while task rows arrive as a stream."""
    sink = _run_summary_stream(spark, tables_dir, work)
    cases, info = _tables(spark, tables_dir, "cases", "case_info")
    return S.current_time_registration_only(spark, cases, info, sink)


# --- added -------------------------------------------------------------------

def stalled_case_age(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Per eligible case: latest task activity and days quiet as of the run date (today by default)."""
    cases, info, tasks = _tables(spark, tables_dir, "cases", "case_info", "tasks")
    return B.stalled_case_age(cases, info, tasks, run_date)


def worker_report_split(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                        run_date=None) -> DataFrame:
    """The flagship report saved split by case worker, one folder each, and read back."""
    root = output_root or scratch_path(spark, "caseaudit-by-worker")
    run_date = run_date_label(run_date, spark)
    write_split_snapshot(time_registration_only(spark, tables_dir), root, "time_registration_only", run_date)
    return read_split_snapshot(spark, root, "time_registration_only", run_date)


def extract_case_tables(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                        run_date=None) -> DataFrame:
    """The case tables copied to one dated extract for all reports of a run; row and key counts."""
    tables = read_case_tables(spark, tables_dir)
    return extract_counts(spark, write_extract(
        spark, tables, output_root or scratch_path(spark, "caseaudit-extracts"), run_date))


# The extracts hold deadlines and decisions on both sides of this day.
OVERDUE_AS_OF = WAITING_AS_OF = "2024-12-31"


def overdue_cases(spark: SparkSession, tables_dir: str, run_date=OVERDUE_AS_OF) -> DataFrame:
    """Eligible cases with unfinished tasks whose deadline has passed."""
    cases, info, tasks = _tables(spark, tables_dir, "cases", "case_info", "tasks")
    return B.overdue_cases(cases, info, tasks, run_date)


def shared_address_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible cases that share an address, to handle them together or spot one registered twice."""
    cases, info = _tables(spark, tables_dir, "cases", "case_info")
    return addresses.shared_addresses(info, B.eligible_cases(cases, info))


def backlog_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases registered, closed and still open, per month and kind of case."""
    return history.backlog_by_month(history.case_lifetimes(*_tables(spark, tables_dir, "cases", "case_info")))


def processing_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from registration to decision, per kind of case and year of decision."""
    return history.processing_times(history.case_lifetimes(*_tables(spark, tables_dir, "cases", "case_info")))


def waiting_time_curve(spark: SparkSession, tables_dir: str, run_date=WAITING_AS_OF) -> DataFrame:
    """How likely an applicant is still to wait after a number of days, undecided cases included."""
    return history.waiting_time_curve(
        history.case_lifetimes(*_tables(spark, tables_dir, "cases", "case_info")), run_date)


# --- change feed -------------------------------------------------------------

def current_tasks(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """The current tasks table, kept from the change feed and read back."""
    root = output_root or scratch_path(spark, "caseaudit-current-tasks")
    version = task_changes.apply_changes(*_tables(spark, tables_dir, "task_changes"), root)
    return task_changes.read_version(spark, root, version)


def time_registration_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When, and for how long, each case had nothing in progress but time registration."""
    return task_changes.time_registration_periods(*_tables(spark, tables_dir, "task_changes"))


def task_stage_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How tasks move from one status to the next, and how long they stay before they do."""
    return task_changes.stage_times(*_tables(spark, tables_dir, "task_changes"))


def stream_case_activity(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Changes per case and week, counted while the change feed streams in."""
    work = work or scratch_path(spark, "caseaudit-activity")
    _tables(spark, tables_dir, "task_changes")  # a stream takes its schema as declared, so the files are checked first
    stream = case_activity.read_change_stream(spark, f"{tables_dir.rstrip('/')}/task_changes[.]parquet",
                                              STREAM_FILES_PER_BATCH)
    case_activity.start_case_activity(stream, f"{work}/activity", f"{work}/checkpoint").awaitTermination()
    return case_activity.case_activity(spark, f"{work}/activity")
