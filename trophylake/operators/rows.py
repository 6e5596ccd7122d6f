"""Narrow transformations that require no shuffle."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, inline, lit, struct


def quoted_name(column: str) -> str:
    """Backtick-quote a column name so Spark treats dots or spaces from a source header literally."""
    return "`" + column.replace("`", "``") + "`"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(spark: SparkSession, **columns: list[str]) -> DataFrame:
    """Create a small DataFrame of string literals in the JVM, without starting a Python worker."""
    arrays = [lit(values).alias(name) for name, values in columns.items()]
    return (
        spark.range(1, numPartitions=1)
        .select(inline(arrays_zip(*arrays)))
        .toDF(*columns)
    )


def select_once(
    rows: DataFrame, *passthrough_cols: Column | str, **computed_cols: Column
) -> DataFrame:
    """Select ``passthrough_cols`` and ``computed_cols``, evaluating each computed column once per row.

    Spark pushes a filter below a projection by duplicating the projected expression, which runs every
    regular expression twice. A single-row generator acts as a barrier to this predicate pushdown.
    """
    computed_struct = struct(
        *(column.alias(name) for name, column in computed_cols.items())
    )
    return rows.select(*passthrough_cols, inline(array(computed_struct)))


def select_parsed(
    rows: DataFrame, *passthrough_cols: Column | str, **parsed_cols: Column
) -> DataFrame:
    """Like :func:`select_once`, but keep only rows where every parsed column is non-null."""
    return select_once(rows, *passthrough_cols, **parsed_cols).where(
        " AND ".join(f"{name} IS NOT NULL" for name in parsed_cols)
    )
