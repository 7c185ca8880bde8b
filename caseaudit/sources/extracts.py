"""One dated extract of the case tables, so that every report of a run reads the same rows.

An extract is a folder ``<root>/run_date=<yyyyMMdd>`` with the tables as
Parquet, in the layout every job reads.  Its row counts are written last and
emptied first, so an extract that is being replaced, or whose writing was
stopped, is never taken for a complete one.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseaudit.functions.dates import run_date_label
from caseaudit.schemas import KEY, TABLES
from caseaudit.sources.tables import conform

CASE_TABLES = ("cases", "case_info", "tasks")
_COUNTS = "table_name STRING, rows BIGINT, null_keys BIGINT, distinct_keys BIGINT"


def write_extract(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, run_date=None) -> str:
    """Copy the case tables to the extract of ``run_date``, replacing it wholly; returns its folder.

    Every table is checked against its declared schema before anything is
    written.  Rows are copied unchanged, as often as they occur.
    """
    checked = {name: conform(tables[name], TABLES[name], name) for name in CASE_TABLES}
    path = f"{root.rstrip('/')}/run_date={run_date_label(run_date, spark)}"
    spark.createDataFrame([], _COUNTS).write.mode("overwrite").parquet(f"{path}/row_counts")
    for name, table in checked.items():
        table.write.mode("overwrite").parquet(f"{path}/{name}.parquet")
    counts = [spark.read.schema(TABLES[name]).parquet(f"{path}/{name}.parquet").agg(
        F.lit(name).alias("table_name"), F.count("*").alias("rows"), F.count_if(F.col(KEY).isNull()).alias("null_keys"),
        F.count_distinct(KEY).alias("distinct_keys")) for name in CASE_TABLES]
    reduce(DataFrame.union, counts).write.mode("overwrite").parquet(f"{path}/row_counts")
    return path


def extract_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per table of an extract its rows, those without a key and its distinct keys; an error if it is incomplete."""
    counts = spark.read.schema(_COUNTS).parquet(f"{path}/row_counts")
    if counts.isEmpty():
        raise ValueError(f"the extract {path} is not complete; write it again")
    return counts
