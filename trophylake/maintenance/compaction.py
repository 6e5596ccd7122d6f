"""Compact the small files left by appends to the silver history into larger files that support partition pruning."""

import dataclasses

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from trophylake.operators.rows import quoted_name
from trophylake.sources.catalog import Layout, TableEntry, parse_partition_values
from trophylake.sources.exports import HISTORY
from trophylake.sources.warehouse import LOAD_ID, Warehouse

# About 200 MB of Parquet.
ROWS_PER_FILE = 8_000_000

_COMPACTED = "compacted"
_GROUP_COLUMNS = ["source_folder", "month"]
_LAYOUT = Layout(
    [LOAD_ID, *_GROUP_COLUMNS],
    {"month": "coalesce(left(string(date_acquired), 7), 'unknown')"},
)


class CompactionMismatchError(RuntimeError):
    """Raised when the compacted files do not contain the same rows as the original files."""


def _find_partitions_to_compact(entry: TableEntry) -> list[str]:
    """Return all partitions of each console and month that has been appended to since its last compaction."""
    if entry.layout != _LAYOUT:
        return list(entry.partitions)
    partition_values = {path: parse_partition_values(path) for path in entry.partitions}
    appended_groups = {
        tuple(group)
        for load_id, *group in partition_values.values()
        if load_id != _COMPACTED
    }
    return [
        path
        for path, (_, *group) in partition_values.items()
        if tuple(group) in appended_groups
    ]


def _in_files(rows: DataFrame, rows_per_file: int) -> DataFrame:
    """Repartition each console and month by its target file count. The number of months bounds the broadcast size."""
    file_counts = rows.groupBy(*_GROUP_COLUMNS).agg(
        ceil(count("*") / rows_per_file).alias("_n_files")
    )
    file_index = pmod(
        xxhash64(spark_partition_id(), "unique_achievementid"), "_n_files"
    )
    repartitioned = (
        rows.join(broadcast(file_counts), _GROUP_COLUMNS)
        .withColumn("_file", file_index)
        .repartition(*_GROUP_COLUMNS, "_file")
    )
    return repartitioned.select(*map(quoted_name, rows.columns))


def _compute_checksum(rows: DataFrame, columns: list[str]) -> Row:
    """Return the row count and an order-independent sum of row hashes. Hashing skips nulls, so null flags are added."""
    fields = [
        field
        for name in map(quoted_name, columns)
        for field in (isnull(name), col(name))
    ]
    return rows.agg(count("*"), F.sum(xxhash64(*fields).cast("decimal(38, 0)"))).first()


def compact_history(warehouse: Warehouse, rows_per_file: int = ROWS_PER_FILE) -> bool:
    """Compact the silver history, partitioned by console and ``month``. Return False if there is nothing to compact.

    Only months with new rows since the last compaction are rewritten, and later appends use the new layout.
    The new files are published only if the checksums match, so a failure leaves the table unchanged.
    """
    warehouse.attach(HISTORY.silver)
    entry = warehouse.entry(HISTORY.silver)
    partitions_to_compact = _find_partitions_to_compact(entry)
    if entry.layout == _LAYOUT and not partitions_to_compact:
        return False

    source_df = warehouse.partitions(entry.name, partitions_to_compact).drop(LOAD_ID)
    rows = source_df.withColumns(
        {"month": expr(_LAYOUT.derived["month"]), LOAD_ID: lit(_COMPACTED)}
    )
    repartitioned = _in_files(rows, rows_per_file)
    staged = warehouse.stage(
        entry.name,
        repartitioned,
        _LAYOUT,
        entry.loads,
        maxRecordsPerFile=2 * rows_per_file,
    )
    if _compute_checksum(
        warehouse.read_staged(staged), source_df.columns
    ) != _compute_checksum(source_df, source_df.columns):
        raise CompactionMismatchError(
            f"{staged.location} differs from {entry.name}, which stays as it was"
        )
    warehouse.publish_partitions(
        dataclasses.replace(staged, loaded_at=entry.loaded_at), partitions_to_compact
    )
    return True


def file_report(warehouse: Warehouse) -> DataFrame:
    """Return row counts, distinct key counts and file statistics per console and month of the compacted history."""
    rows = warehouse.table(HISTORY.silver).selectExpr(
        "source_folder AS console",
        "month",
        "unique_achievementid",
        "_metadata.file_path",
        "_metadata.file_size",
    )
    group_cols = ["console", "month"]
    counts = rows.groupBy(*group_cols).agg(
        *map(expr, ["count(*) n_rows", "count(DISTINCT unique_achievementid) n_keys"])
    )
    grouped_files = rows.drop("unique_achievementid").distinct().groupBy(*group_cols)
    file_stats = grouped_files.agg(
        *map(
            expr,
            [
                "count(*) n_files",
                "sum(file_size) n_bytes",
                "max(file_size) largest_bytes",
            ],
        )
    )
    return counts.join(file_stats, group_cols)
