"""Row numbers, ranks and percentiles computed without moving a whole table or group into a single partition."""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from trophylake.operators.joins import lookup
from trophylake.runtime import checkpoint

# monotonically_increasing_id() stores the partition ID in its upper bits and the row index in the lower 33.
_ROW_BITS = 33


def with_surrogate_key(
    df: DataFrame, key_col: str, order_by: Sequence[Column | str], start: int = 1
) -> DataFrame:
    """Prepend ``key_col``, equivalent to ``row_number() OVER (ORDER BY order_by)`` as a bigint.

    Rows are range-partitioned, sorted and numbered within each partition. A checkpoint keeps the numbers
    stable even if executors are lost. They are then offset by the row counts of the preceding partitions, and
    only those counts are collected. Duplicate rows may span several partitions, because the input partition
    ID is the last range column. Keys are deterministic if ``order_by`` ties only between identical rows.
    """
    partitioned_df = checkpoint(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumn("_slot", monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright(_slot, {_ROW_BITS}))"
    n_partitions = partitioned_df.rdd.getNumPartitions()
    row_counts = (
        dict(partitioned_df.groupBy(expr(partition_id_sql)).count().collect())
        if n_partitions > 1
        else {}
    )
    offsets = list(
        accumulate(
            (
                row_counts.get(partition_id, 0)
                for partition_id in range(n_partitions - 1)
            ),
            initial=start,
        )
    )
    # JSON keeps the offsets a single literal in the query plan, however many partitions there are.
    offset_sql = (
        f"from_json('{json.dumps(offsets)}', 'array<bigint>')[{partition_id_sql}]"
    )
    return partitioned_df.selectExpr(
        f"{offset_sql} + (_slot & {2**_ROW_BITS - 1}) AS {key_col}", "*"
    ).drop("_slot")


def with_row_number(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    size: str | None = None,
) -> DataFrame:
    """Add ``row_number()`` and an optional group ``size`` column, for non-null groups too large for one task."""
    numbered_df = with_surrogate_key(df, "_number", [*group_cols, *order_by])
    group_stats_df = numbered_df.groupBy(*group_cols).agg(
        F.min("_number").alias("_first"), count("*").alias(size or "_size")
    )
    ranked_df = lookup(numbered_df, group_stats_df, group_cols).withColumn(
        output_col, expr("_number - _first + 1")
    )
    return ranked_df.drop("_number", "_first", "_size")


def with_rank(
    df: DataFrame, output_col: str, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add each row's ``rank()`` within its group by ascending ``value_col``; null values get a null rank.

    Only each group's histogram is sorted, so this suits low-cardinality values such as counts and
    dates. ``df`` is read twice; checkpoint it if it is expensive to compute.
    """
    histogram_df = (
        df.where(f"{value_col} IS NOT NULL").groupBy(*group_cols, value_col).count()
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks_df = histogram_df.select(
        *group_cols,
        value_col,
        (coalesce(F.sum("count").over(preceding_window), lit(0)) + 1).alias(output_col),
    )
    return lookup(df, ranks_df, [*group_cols, value_col], "left")


def compute_percentiles(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group from one row per value, weighted by ``weight_col``.

    ``percentiles`` maps output column names to integer percents; ``extra_aggs`` are additional group aggregates.
    """
    group_window = Window.partitionBy(*group_cols)
    cumulative_df = histogram_df.select(
        "*",
        F.sum(weight_col).over(group_window.orderBy(value_col)).alias("_reached"),
        F.sum(weight_col).over(group_window).alias("_total"),
    )
    percentile_aggs = [
        expr(
            f"min({value_col}) FILTER (WHERE _reached * 100 >= _total * {percent}) AS {name}"
        )
        for name, percent in percentiles.items()
    ]
    return cumulative_df.groupBy(*group_cols).agg(*extra_aggs, *percentile_aggs)
