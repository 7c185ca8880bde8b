"""What several text operators share: word splitting and written intermediate tables."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseaudit.session import scratch_path
from caseaudit.sources.files import remove_own_folder

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\v\f\r"


def split_words(text: Column | str) -> Column:
    """What lies between ASCII white space, with empty texts where blanks follow each other; for NULL one empty text."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    for blank in BLANKS[1:]:  # cheaper than splitting by a regular expression
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.split(text, " ")


def words(text: Column | str) -> Column:
    """The words of a text between ASCII white space; NULL text has none."""
    return F.array_remove(split_words(text), "")


def let(value: Column, body) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


@contextmanager
def dropping_shuffle_files(spark: SparkSession):
    """Spark drops the shuffle files of every query in the block as soon as it ends."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back."""
    with dropping_shuffle_files(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write ``df`` to the cluster's shared folder; return the table read back and its path.

    The written table cuts the lineage and survives lost executors.
    """
    path = scratch_path(df.sparkSession, purpose)
    return _write(df, path), path


@contextmanager
def staging(spark: SparkSession):
    """Yields a function like ``stage`` returning the table only; its folders go when the block ends.

    For tables that nothing returned to the caller still reads.
    """
    made: list[str] = []

    def put(df: DataFrame, purpose: str) -> DataFrame:
        path = scratch_path(spark, purpose)
        made.append(path)
        return _write(df, path)

    try:
        yield put
    finally:
        for path in made:
            remove_own_folder(spark, path)
