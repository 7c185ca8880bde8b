"""Reading the case tables with their declared schemas.

A source is a Parquet path (an extract) or a JDBC table.  Its schema is
checked against the declared one before any row is read: a declared column
that is missing, or whose type cannot be widened safely to the declared
type, fails the read.  Extra source columns are dropped, so only declared
columns reach the scan (column pruning) and filters on them push down.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseaudit.schemas import KEY, TABLES

_INTEGRAL_ORDER = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TABLE_NAME = re.compile(r"^(\[?[^.\[\]]+\]?\.){1,2}\[?[^.\[\]]+\]?$")


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it in an incompatible type."""


def compatible(source: T.DataType, declared: T.DataType) -> bool:
    """Whether a source type can be read as the declared type without loss."""
    if source == declared:
        return True
    if isinstance(declared, T.StringType):
        return isinstance(source, (T.StringType, T.CharType, T.VarcharType))
    if type(declared) in _INTEGRAL_ORDER and type(source) in _INTEGRAL_ORDER:
        return _INTEGRAL_ORDER.index(type(source)) <= _INTEGRAL_ORDER.index(type(declared))
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(source, (T.DateType, T.TimestampNTZType))
    if isinstance(declared, T.TimestampType):
        return isinstance(source, (T.DateType, T.TimestampType))
    return False


def conform(df: DataFrame, schema: T.StructType, source_name: str = "source") -> DataFrame:
    """Select the declared columns in declared order and types, or raise ``SchemaMismatch``."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name!r}")
        elif not compatible(actual[field.name], field.dataType):
            problems.append(f"column {field.name!r} is {actual[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{source_name}: " + "; ".join(problems))
    return df.select(*[
        F.col(f.name) if actual[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet extract, checked against and conformed to ``schema``."""
    return conform(spark.read.parquet(path), schema, path)


def read_jdbc(spark: SparkSession, url: str, table: str, schema: T.StructType, *,
              properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None, predicates: list[str] | None = None) -> DataFrame:
    """Read a database table named ``schema.table`` or ``database.schema.table``.

    Large tables are read in parallel slices that together cover each row
    once: either Spark's range slices over a numeric, date or timestamp
    ``partition_column`` (the first slice also takes values below
    ``lower_bound`` and NULLs, the last those above ``upper_bound``), or
    explicit ``predicates``, which must be disjoint and cover every row.
    Parallel slices are separate queries and do not share one snapshot of the
    database; extract to Parquet first when that matters.
    """
    if not _TABLE_NAME.match(table):
        raise ValueError(f"table name {table!r} must have two or three parts")
    options = {"preferTimestampNTZ": "true", **(properties or {})}
    if predicates:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=dict(options))
    elif partition_column is not None:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions,
                             properties=dict(options))
    else:
        raise ValueError("name a partition_column or predicates, so that more than one task reads the table")
    return conform(df, schema, table)


def date_slices(column: str, start: str, end: str, slices: int) -> list[str]:
    """Predicates that split a table into ``slices`` ranges of a date or timestamp column.

    For columns with few NULLs.  The ranges are half-open and equally wide
    between ``start`` and ``end`` (ISO dates); the first also takes everything before ``start``
    and NULLs, the last everything from its lower bound on, so together the
    predicates cover every row exactly once.  Pass them as ``predicates`` to
    ``read_jdbc``.
    """
    if slices < 1:
        raise ValueError("slices must be at least 1")
    first, last = _dt.date.fromisoformat(start), _dt.date.fromisoformat(end)
    if last <= first:
        raise ValueError("end must be after start")
    step = (last - first) / slices
    bounds = [first + step * i for i in range(1, slices)]
    literal = [f"'{b.isoformat()}'" for b in bounds]
    if not literal:
        return [f"{column} IS NULL OR {column} IS NOT NULL"]
    out = [f"{column} < {literal[0]} OR {column} IS NULL"]
    for lo, hi in zip(literal, literal[1:]):
        out.append(f"{column} >= {lo} AND {column} < {hi}")
    out.append(f"{column} >= {literal[-1]}")
    return out


def read_case_tables(spark: SparkSession, tables_dir: str,
                     names=("cases", "case_info", "tasks")) -> dict[str, DataFrame]:
    """Read the named case tables from ``<tables_dir>/<name>.parquet`` with their declared schemas.

    Reading a Parquet schema is a small Spark job, so the tables are checked
    concurrently; a mismatch in any of them raises ``SchemaMismatch``.
    """
    base = tables_dir.rstrip("/")
    names = tuple(names)
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        frames = list(pool.map(lambda n: read_parquet(spark, f"{base}/{n}.parquet", TABLES[n]), names))
    return dict(zip(names, frames))


def key_slices(column: str, slices: int) -> list[str]:
    """Predicates that split a table into ``slices`` ranges of a column of UUIDs held as text.

    UUIDs are spread evenly, so the ranges are of like size, but for keys that
    hold many rows.  Each row is in one range, given an order of text that
    puts digits before letters; rows without a key are in the first.
    """
    if slices < 1:
        raise ValueError("slices must be at least 1")
    bounds = [f"'{(i << 32) // slices:08X}-0000-0000-0000-000000000000'" for i in range(1, slices)]
    if not bounds:
        return [f"{column} IS NULL OR {column} IS NOT NULL"]
    return [f"{column} < {bounds[0]} OR {column} IS NULL",
            *[f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(bounds, bounds[1:])],
            f"{column} >= {bounds[-1]}"]


@dataclass(frozen=True)
class Database:
    """A connection (JDBC ``url`` and ``properties``) and the names of the case tables in it.

    ``tables`` maps ``cases``, ``case_info`` and ``tasks`` to names of two or
    three parts.  Each is read in ``slices`` parallel queries by ``case_id``.
    """

    url: str
    tables: Mapping[str, str]
    properties: Mapping[str, str] = field(default_factory=dict)
    slices: int = 16


def read_database(spark: SparkSession, source: Database) -> dict[str, DataFrame]:
    """The case tables of a database, checked against their declared schemas."""
    return {name: read_jdbc(spark, source.url, table, TABLES[name], properties=source.properties,
                            predicates=key_slices(KEY, source.slices)) for name, table in source.tables.items()}
