"""One-pass table profiles: longest rendered values, display widths, NULL and distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseaudit.functions.text import rendered_length


def column_max_length(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column, in column order: the longest value rendered as text.

    ``max_length`` counts Unicode code points and ignores NULLs; it is NULL
    for a column without values, including on an empty table.  All columns
    are measured by a single global aggregation (partial per partition,
    then one tiny merge), and the result is unpivoted to a row per column.
    """
    columns = list(df.columns if columns is None else columns)
    wide = df.agg(*[F.max(rendered_length(F.col(c))).alias(f"_{i}") for i, c in enumerate(columns)])
    return _unpivot(wide, columns, "max_length", "int")


def column_display_width(df: DataFrame, columns: Sequence[str] | None = None,
                         padding: int = 2) -> DataFrame:
    """Display width per column: the longer of the longest value and the heading, plus ``padding``.

    A column without values is as wide as its heading plus the padding.
    """
    lengths = column_max_length(df, columns)
    return lengths.withColumn(
        "width",
        (F.greatest(F.col("max_length"), F.char_length("column_name")) + F.lit(padding)).cast("int"))


def profile_table(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column, in table order: rows, NULLs, distinct non-null values and longest rendered value.

    Each row is unpivoted to (column, value-as-text) pairs; one aggregation per
    (column, value) -- partial per partition, so a value held by a third of
    the rows costs one row per partition -- and a small one per column give
    every figure for every column in one scan.  Text rendering is injective
    per type, so distinct texts are distinct values.
    """
    columns = list(df.columns if columns is None else columns)
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.col(c).cast("string").alias("text"))
        for i, c in enumerate(columns)])).alias("p")).select("p.ordinal", "p.text")
    per_value = pairs.groupBy("ordinal", "text").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("ordinal").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("text").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("text").alias("distinct_values"),
        F.max(F.char_length("text")).alias("max_length"))
    names = df.sparkSession.createDataFrame(
        list(enumerate(columns)), "ordinal INT, column_name STRING")
    # Both sides have at most one row per column of the profiled table.
    return (names.join(F.broadcast(per_column), "ordinal", "left")
            .orderBy("ordinal")
            .select("column_name",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                    F.col("max_length").cast("int").alias("max_length")))


def _unpivot(wide: DataFrame, columns: list[str], value_name: str, value_type: str) -> DataFrame:
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"),
                 F.col(f"_{i}").cast(value_type).alias(value_name))
        for i, c in enumerate(columns)])).alias("s")
    return wide.select(stacked).select("s.column_name", f"s.{value_name}")
