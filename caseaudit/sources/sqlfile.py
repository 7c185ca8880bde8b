"""Reports stored as Spark SQL text files."""

from __future__ import annotations

from collections.abc import Mapping
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession


def read_query_text(spark: SparkSession, path: str) -> str:
    """The query text of a UTF-8 file; invalid UTF-8 or an unreadable file raises.

    The file is read through Spark's ``binaryFile`` source, so any file system
    the cluster can reach works, and decoded strictly.
    """
    row = spark.read.format("binaryFile").load(path).select("content").first()
    if row is None:
        raise FileNotFoundError(path)
    return bytes(row["content"]).decode("utf-8")


def run_sql(spark: SparkSession, text: str, tables: Mapping[str, DataFrame],
            args: Mapping[str, object] | None = None) -> DataFrame:
    """Run a Spark SQL query against ``tables``, registered as temporary views.

    Named parameters in ``args`` are bound as values (``:name`` markers),
    never pasted into the text.  Parsing and analysis happen here, so text
    that is not a valid query fails before any row is produced.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text.strip().rstrip(";"), args=dict(args) if args else None)


def run_sql_file(spark: SparkSession, path: str, tables: Mapping[str, DataFrame],
                 args: Mapping[str, object] | None = None) -> DataFrame:
    """Run the Spark SQL query stored in the file ``path`` (see ``run_sql``)."""
    return run_sql(spark, read_query_text(spark, path), tables, args)


def packaged_query(name: str) -> str:
    """Text of a report query shipped with the library, such as ``time_registration_only``."""
    return files("caseaudit.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
