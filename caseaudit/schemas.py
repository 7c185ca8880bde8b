"""Declared schemas of the case tables and of the report.

Nothing in the source database is declared non-null or unique, so every
field is nullable and no operator assumes a key is unique.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "case_id"

CASES = T.StructType([
    T.StructField("case_id", T.StringType()),
    T.StructField("case_no", T.StringType()),
    T.StructField("case_date", T.TimestampNTZType()),
    T.StructField("title", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("worker", T.StringType()),
])

CASE_INFO = T.StructType([
    T.StructField("case_id", T.StringType()),
    T.StructField("decision_date", T.TimestampNTZType()),
    T.StructField("closed_date", T.TimestampNTZType()),
    T.StructField("address", T.StringType()),
    T.StructField("case_type", T.StringType()),
])

TASKS = T.StructType([
    T.StructField("case_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("finished_date", T.TimestampNTZType()),
    T.StructField("due_date", T.TimestampNTZType()),
    T.StructField("start_date", T.TimestampNTZType()),
])

# A feed of changes to tasks: the task's values after each change.
TASK_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("task_id", T.LongType()),
    T.StructField("case_id", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("operation", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("finished_date", T.TimestampNTZType()),
    T.StructField("due_date", T.TimestampNTZType()),
    T.StructField("start_date", T.TimestampNTZType()),
])

AUDIT_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
])

TABLES = {
    "cases": CASES,
    "case_info": CASE_INFO,
    "tasks": TASKS,
    "task_changes": TASK_CHANGES,
    "audit_rules": AUDIT_RULES,
}

# The nine report columns, in report order.
REPORT = T.StructType([
    T.StructField("case_no", T.StringType()),
    T.StructField("case_date", T.DateType()),
    T.StructField("decision_date", T.DateType()),
    T.StructField("closed_date", T.DateType()),
    T.StructField("address", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("case_type", T.StringType()),
    T.StructField("worker", T.StringType()),
    T.StructField("state", T.StringType()),
])

REPORT_COLUMNS = tuple(REPORT.fieldNames())
REPORT_DATE_COLUMNS = ("case_date", "decision_date", "closed_date")
