"""The report batch: all backlog reports from one consistent read, as dated snapshots.

The batch reads ``cases``, ``case_info`` and ``tasks`` once and materialises
the rows of every report together -- one row per pairing of a case row and a
detail row whose key is in any report, with the three membership flags --
as a staging table in the cluster's shared folder (``spark.checkpoint.dir``).
Each report is then a filter of that one table, sorted and written to its
own dated snapshot, so all reports agree even if the source tables change
during the run, and a lost executor re-reads the staged table rather than
recomputing from the source.  Writing the table costs one computation of
the plan (a reliable RDD checkpoint would compute it twice).  The staging
folder is removed once the snapshots are written.  Its place follows from
the output root and run date, so what a killed run leaves there is replaced
and removed by the next run for that day.
Report rows leave the cluster only through the snapshots; the batch returns
one row per report with its row count, read from the written snapshot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseaudit.functions.dates import run_date_label
from caseaudit.operators.rules import DEFAULT_RULES, Rule, excluded_rows
from caseaudit.plans.backlog import (
    MEMBERSHIP_FLAGS, REPORTS, backlog_status, project_report, sort_report)
from caseaudit.schemas import KEY, REPORT_COLUMNS
from caseaudit.session import shared_dir
from caseaudit.sources.files import remove_own_folder
from caseaudit.sources.snapshots import complete_run_dates, snapshot_path, write_snapshot
from caseaudit.sources.sqlfile import run_sql_file

QUARANTINE = "excluded_cases"


def all_report_rows(cases: DataFrame, info: DataFrame, tasks: DataFrame,
                    rules: Sequence[Rule] = DEFAULT_RULES, case_sensitive: bool = False) -> DataFrame:
    """Report rows of every report at once, each with the three membership flags."""
    status = backlog_status(cases, info, tasks, rules, case_sensitive)
    any_report = F.lit(False)
    for flag in MEMBERSHIP_FLAGS:
        any_report = any_report | F.col(flag)
    members = status.where(any_report).select(KEY, *MEMBERSHIP_FLAGS)
    # One row per member key, so joining cases to it keeps each case row once
    # and attaches the flags; the status is planned and computed only once.
    pairs = cases.join(members, KEY, "inner").join(info, KEY, "inner")
    return project_report(pairs, carry=MEMBERSHIP_FLAGS)


def staging_path(spark: SparkSession, root: str, label: str) -> str:
    """Where the batch for ``root`` and a run date stages its rows, in the shared folder.

    The setting itself is used, since a session's own checkpoint folder is new with every session.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{shared.rstrip('/')}/caseaudit-batch-{md5(root.rstrip('/').encode()).hexdigest()}-{label}"


def run_reports(spark: SparkSession, cases: DataFrame, info: DataFrame, tasks: DataFrame,
                root: str, run_date=None, reports: Sequence[str] = REPORTS,
                rules: Sequence[Rule] = DEFAULT_RULES, case_sensitive: bool = False,
                quarantine: bool = False, collation: str | None = None) -> DataFrame:
    """Make every report from one read of the tables and save each as a dated snapshot.

    Returns one row per report: ``report``, ``run_date`` (yyyyMMdd) and
    ``rows``.  A report without rows still gets an empty snapshot and a
    count of 0.  Rerunning for the same run date replaces its snapshots;
    other run dates are untouched.  With ``quarantine`` the case rows the
    rules drop are saved beside the reports, with their reasons; with
    ``collation`` (such as ``"da"``) the reports sort under that collation.
    """
    label = run_date_label(run_date, spark)
    staging = staging_path(spark, root, label)
    counts = []
    try:
        all_report_rows(cases, info, tasks, rules, case_sensitive).write.mode("overwrite").parquet(staging)
        rows = spark.read.parquet(staging)
        for report in reports:
            shaped = sort_report(rows.where(F.col(f"in_{report}")).select(*REPORT_COLUMNS), collation)
            path = write_snapshot(shaped, root, report, label)
            counts.append((report, label, spark.read.parquet(path).count()))
        if quarantine:
            write_snapshot(excluded_rows(cases, rules, case_sensitive), root, QUARANTINE, label)
    finally:
        remove_own_folder(spark, staging)
    return spark.createDataFrame(counts, "report STRING, run_date STRING, rows BIGINT")


def snapshot_counts(spark: SparkSession, root: str, run_date=None,
                    reports: Sequence[str] = REPORTS) -> DataFrame:
    """Rows read back from each report's complete snapshot of ``run_date`` (0 when there is none)."""
    label = run_date_label(run_date, spark)
    counts = []
    for report in reports:
        complete = label in complete_run_dates(spark, root, report)
        n = spark.read.parquet(snapshot_path(root, report, label)).count() if complete else 0
        counts.append((report, n))
    return spark.createDataFrame(counts, "report STRING, rows BIGINT")


def run_stored_reports(spark: SparkSession, tables: Mapping[str, DataFrame], reports: Sequence[tuple[str, str]],
                       root: str, run_date=None) -> DataFrame:
    """Run (report name, SQL file) pairs over ``tables`` and save each result as a dated snapshot.

    Returns per pair ``report``, the snapshot's ``rows`` and its
    ``column_names``.  Every file is read and analysed, and names are checked
    for repeats, before anything is written.
    """
    names = [name for name, _ in reports]
    if len(set(names)) < len(names):
        raise ValueError(f"report names repeat: {sorted({n for n in names if names.count(n) > 1})}")
    label = run_date_label(run_date, spark)
    results = [(name, run_sql_file(spark, path, tables)) for name, path in reports]
    saved = []
    for name, result in results:
        rows = spark.read.parquet(write_snapshot(result, root, name, label))
        saved.append((name, rows.count(), result.columns))
    return spark.createDataFrame(saved, "report STRING, rows BIGINT, column_names ARRAY<STRING>")
