"""Dated report snapshots.

A report is saved under ``<root>/<report>/run_date=<yyyyMMdd>``.  Writing
again for the same run date replaces that folder wholly (an empty result
included) and leaves other run dates alone.  Spark's commit protocol stages
task output and publishes it at job commit, ending with a ``_SUCCESS``
marker; readers take only folders that carry the marker, so a write stopped
half-way never reads as a complete snapshot, and rerunning the write needs no
manual clean-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseaudit.functions.dates import DISPLAY_DATE_FORMAT, run_date_label
from caseaudit.schemas import REPORT
from caseaudit.sources.files import complete_subfolders

# Options for the spreadsheet-like text form: every value quoted, quotes
# doubled, line breaks and edge whitespace preserved, dates day-month-year.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": DISPLAY_DATE_FORMAT,
}


def snapshot_path(root: str, report: str, run_date=None, spark=None) -> str:
    return f"{root.rstrip('/')}/{report}/run_date={run_date_label(run_date, spark)}"


def write_snapshot(df: DataFrame, root: str, report: str, run_date=None,
                   fmt: str = "parquet") -> str:
    """Save ``df`` as the ``report`` snapshot of ``run_date``, replacing a same-day one."""
    path = snapshot_path(root, report, run_date, df.sparkSession)
    writer = df.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(**_CSV_OPTIONS).csv(path)
    else:
        raise ValueError(f"unknown snapshot format {fmt!r}")
    return path


def write_csv_snapshot(df: DataFrame, root: str, report: str, run_date=None,
                       headings: dict[str, str] | None = None) -> str:
    """Save a report as UTF-8 text with a header line and dd-MM-yyyy dates.

    ``headings`` renames columns in the header line, such as the Danish
    report headings.
    """
    if headings:
        df = df.withColumnsRenamed({c: h for c, h in headings.items() if c in df.columns})
    return write_snapshot(df, root, report, run_date, fmt="csv")


def complete_run_dates(spark: SparkSession, root: str, report: str) -> list[str]:
    """The run dates of ``report`` whose snapshot carries the completion marker, sorted."""
    return complete_subfolders(spark, f"{root.rstrip('/')}/{report}", "run_date")


def read_snapshots(spark: SparkSession, root: str, report: str, run_date=None,
                   schema: T.StructType = REPORT, fmt: str = "parquet") -> DataFrame:
    """Read the complete snapshots of ``report`` as one table with ``run_date`` as yyyyMMdd text.

    With ``run_date`` only that date's snapshot is read.  Without complete
    snapshots the result is empty, with the same columns.
    """
    dates = complete_run_dates(spark, root, report)
    if run_date is not None:
        wanted = run_date_label(run_date, spark)
        dates = [d for d in dates if d == wanted]
    full = T.StructType(list(schema.fields) + [T.StructField("run_date", T.StringType())])
    if not dates:
        return spark.createDataFrame([], full)
    base = f"{root.rstrip('/')}/{report}"
    paths = [f"{base}/run_date={d}" for d in dates]
    reader = spark.read.option("basePath", base)
    if fmt == "parquet":
        df = reader.schema(full).parquet(*paths)
    elif fmt == "csv":
        df = reader.options(**_CSV_OPTIONS).option("multiLine", "true").schema(full).csv(paths)
    else:
        raise ValueError(f"unknown snapshot format {fmt!r}")
    return df.select(*[F.col(f.name) for f in full.fields])


def read_csv_snapshot(spark: SparkSession, root: str, report: str, run_date=None,
                      columns=tuple(REPORT.fieldNames())) -> DataFrame:
    """Read a text snapshot back as text columns, without type inference."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_snapshots(spark, root, report, run_date, schema=schema, fmt="csv").drop("run_date")


def report_changes(spark: SparkSession, root: str, report: str, before, after,
                   schema: T.StructType = REPORT) -> DataFrame:
    """Rows that entered or left a report between two complete snapshots.

    ``change`` is ``entered`` for rows of the ``after`` snapshot beyond those
    of ``before`` and ``left`` for the reverse, compared as multisets of
    whole rows (a repeated row that lost one copy left once).  A run date
    without a complete snapshot counts as an empty report.  Each side is one
    distributed set difference: a shuffle on all columns, no collection.
    """
    old = read_snapshots(spark, root, report, before, schema).drop("run_date")
    new = read_snapshots(spark, root, report, after, schema).drop("run_date")
    entered = new.exceptAll(old).withColumn("change", F.lit("entered"))
    left = old.exceptAll(new).withColumn("change", F.lit("left"))
    return entered.unionByName(left).select("change", *schema.fieldNames())


def write_split_snapshot(df: DataFrame, root: str, report: str, run_date=None,
                         by: str = "worker") -> str:
    """Save a report split by ``by`` (one folder per value) under ``<root>/<report>_by_<by>``.

    The layout is ``<root>/<report>_by_<by>/run_date=<d>/split=<value>``.  The
    files keep the column itself, so NULL and empty text stay apart although
    they share a folder.  Rows are gathered by value, about one file each; a
    value holding a large share of the rows is split over many tasks.  A
    same-day rerun replaces the whole dated folder.
    """
    path = snapshot_path(root, f"{report}_by_{by}", run_date, df.sparkSession)
    (df.withColumn("split", F.col(by)).hint("rebalance", "split")
     .write.mode("overwrite").partitionBy("split").parquet(path))
    return path


def read_split_snapshot(spark: SparkSession, root: str, report: str, run_date=None,
                        by: str = "worker", schema: T.StructType = REPORT) -> DataFrame:
    """Read a split snapshot back with the report's columns, the split column as text."""
    name = f"{report}_by_{by}"
    dates = complete_run_dates(spark, root, name)
    wanted = run_date_label(run_date, spark)
    if wanted not in dates:
        return spark.createDataFrame([], schema)
    path = f"{root.rstrip('/')}/{name}/run_date={wanted}"
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
