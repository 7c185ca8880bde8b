"""Parent/child relations between cases and their tasks.

The central operator is ``task_summary``: one aggregation over the task table
that counts, per case key, every task property the reports test.  The
"some", "none" and "all tasks match" tests are then comparisons of those
counts, so all reports share a single scan and a single shuffle of the
largest table.  Partial (map-side) aggregation collapses a case holding a
large share of all tasks to one row per input partition before the shuffle.

Joins are equi-joins on the case key.  Adaptive execution chooses broadcast
or sort-merge at runtime from measured sizes and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseaudit.functions.tasks import (
    is_active, is_time_registration, is_undated, is_unfinished, is_unstarted)
from caseaudit.schemas import KEY

SUMMARY_COUNTS = ("tasks", "active_tasks", "time_registration_tasks",
                  "undated_tasks", "unstarted_tasks", "unfinished_tasks")


def active_tasks(tasks: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Task rows in progress, unchanged and with repeats kept."""
    return tasks.where(is_active(F.col("status"), case_sensitive))


def undated_tasks(tasks: DataFrame) -> DataFrame:
    """Task rows with neither a finished date nor a due date."""
    return tasks.where(is_undated())


def task_summary_columns(case_sensitive: bool = False) -> list[Column]:
    """The aggregate expressions of ``task_summary``, for reuse in batch and streaming plans."""
    active = is_active(F.col("status"), case_sensitive)
    return [
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(active).alias("active_tasks"),
        F.count_if(active & is_time_registration(F.col("title"), case_sensitive))
        .alias("time_registration_tasks"),
        F.count_if(is_undated()).alias("undated_tasks"),
        F.count_if(is_unstarted()).alias("unstarted_tasks"),
        F.count_if(is_unfinished()).alias("unfinished_tasks"),
    ]


def task_summary(tasks: DataFrame, case_sensitive: bool = False, key: str = KEY) -> DataFrame:
    """One row per non-null key in ``tasks`` with the counts in ``SUMMARY_COUNTS``.

    Repeated rows count each time.  A NULL title is never time registration.
    """
    return (tasks.where(F.col(key).isNotNull())
            .groupBy(key).agg(*task_summary_columns(case_sensitive)))


def count_matching(tasks: DataFrame, predicate: Column, key: str = KEY) -> DataFrame:
    """Per non-null key: all child rows, and those meeting ``predicate`` (NULL counts as not)."""
    return (tasks.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("tasks"),
                 F.count_if(F.coalesce(predicate, F.lit(False))).alias("matching_tasks")))


def all_match(children: DataFrame, scope: Column, predicate: Column, key: str = KEY,
              count_name: str = "scoped") -> DataFrame:
    """"For all": keys with at least one child in ``scope``, every one of which meets ``predicate``.

    Counts are compared rather than using ``bool_and``, which skips NULLs: a
    NULL predicate disqualifies the key.  Returns the key and the number of
    children in scope.
    """
    in_scope = F.coalesce(scope, F.lit(False))
    return (children.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count_if(in_scope).alias(count_name),
                 F.count_if(in_scope & F.coalesce(predicate, F.lit(False))).alias("_matching"))
            .where((F.col(count_name) > 0) & (F.col(count_name) == F.col("_matching")))
            .drop("_matching"))


def with_any(parents: DataFrame, children: DataFrame, predicate: Column | None = None,
             key: str = KEY) -> DataFrame:
    """"Some": parent rows, as often as they occur, with at least one child meeting ``predicate``."""
    keys = children if predicate is None else children.where(predicate)
    return parents.join(distinct_keys(keys, key), key, "left_semi")


def with_none(parents: DataFrame, children: DataFrame, predicate: Column | None = None,
              key: str = KEY) -> DataFrame:
    """"None": parent rows with no child meeting ``predicate`` (childless parents included)."""
    keys = children if predicate is None else children.where(predicate)
    return parents.join(distinct_keys(keys, key), key, "left_anti")


def distinct_keys(df: DataFrame, key: str = KEY) -> DataFrame:
    """The distinct non-null keys of ``df``; pre-aggregated map-side before the shuffle."""
    return df.where(F.col(key).isNotNull()).select(key).distinct()


def join_case_info(cases: DataFrame, info: DataFrame, key: str = KEY) -> DataFrame:
    """Cases with their details: every pair of rows with equal, non-null key; repeats multiply."""
    return cases.join(info, key, "inner")


def tasks_for_join(tasks: DataFrame) -> DataFrame:
    """Task columns named for a join with cases: the task title becomes ``task_title``."""
    return tasks.withColumnRenamed("title", "task_title")


def join_case_tasks(cases: DataFrame, tasks: DataFrame, key: str = KEY) -> DataFrame:
    """One row per pair of a case row and a task row with equal, non-null key."""
    return cases.join(tasks_for_join(tasks), key, "inner")


def left_join_undated(cases: DataFrame, tasks: DataFrame, key: str = KEY) -> DataFrame:
    """Cases paired with their undated tasks, plus one all-NULL task for cases with no task.

    Equal to ``cases LEFT JOIN tasks WHERE finished_date IS NULL AND due_date IS NULL``
    -- "some undated task, or no task" -- but planned as an inner join on the
    undated tasks plus an anti join on the task keys.  The inner join lets
    adaptive execution split a case holding a large share of all tasks,
    which an outer join with that skew on its inner side cannot.
    """
    task_cols = [c for c in tasks_for_join(tasks).columns if c != key]
    paired = cases.join(tasks_for_join(undated_tasks(tasks)), key, "inner")
    schema = tasks_for_join(tasks).schema
    childless = cases.join(distinct_keys(tasks, key), key, "left_anti").select(
        *cases.columns, *[F.lit(None).cast(schema[c].dataType).alias(c) for c in task_cols])
    return paired.unionByName(childless)


def orphans(children: DataFrame, parents: DataFrame, key: str = KEY) -> DataFrame:
    """Child rows whose key is NULL or names no parent row.

    Both sides come straight from a shuffle, so adaptive execution can split
    a key that holds a large share of the children.
    """
    return children.join(parents.select(key), key, "left_anti")
