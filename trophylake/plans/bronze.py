"""Bronze layer: all raw records as delivered, with lineage columns and a console-qualified key."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from trophylake.operators.rows import create_literal_df, union_by_name
from trophylake.runtime import run_concurrently, with_concurrent_writers
from trophylake.sources.csv_exports import ExportScan, RawZone, scan_export
from trophylake.sources.erased_players import exclude_erased_players
from trophylake.sources.exports import EXPORTS, Export
from trophylake.sources.records import (
    BRONZE_LAYOUT,
    DELIVERY_DAY,
    Records,
    with_delivery_day,
    with_key,
)
from trophylake.sources.warehouse import LOAD_ID, Warehouse

# One task reads an entire CSV file regardless of size. It buffers one row group per quarter, never the whole file.
_MAX_OPEN_QUARTER_FILES = 40
_WRITE_OPTIONS = {"parquet.block.size": 16 << 20}


def _overwrite_table(warehouse: Warehouse, df: DataFrame, export: Export) -> None:
    load_id = f"full-{uuid.uuid4().hex[:8]}"
    filtered_df = with_concurrent_writers(
        exclude_erased_players(warehouse, df), _MAX_OPEN_QUARTER_FILES
    )
    warehouse.replace(
        export.bronze, filtered_df, BRONZE_LAYOUT, [load_id], **_WRITE_OPTIONS
    )


def load_landed(warehouse: Warehouse, records: Records, export: Export) -> None:
    """Overwrite an export's bronze table with the records from a landing zone."""
    delivery_cols = {
        "delivered_on": col("delivered_on").cast("string"),
        DELIVERY_DAY: col("delivered_on"),
    }
    _overwrite_table(
        warehouse, records.bronze(export).withColumns(delivery_cols), export
    )


def load_export(warehouse: Warehouse, raw_zone: RawZone, export: Export) -> ExportScan:
    """Overwrite the data and schema of an export's bronze table from the per-console CSV files.

    Returns which consoles were loaded and which were missing. If all are missing, or a file can't be
    read, the load fails and the existing table is left unchanged.
    """
    scan = scan_export(warehouse.spark, raw_zone, export.file_name)
    _overwrite_table(warehouse, with_delivery_day(with_key(scan.rows, export)), export)
    return scan


def append_records(
    warehouse: Warehouse, records: DataFrame, export: Export, load_id: str | int
) -> bool:
    """Append records with lineage to an export's bronze table; return False if ``load_id`` was already loaded."""
    df = with_concurrent_writers(
        with_delivery_day(with_key(records, export)), _MAX_OPEN_QUARTER_FILES
    )
    return warehouse.append(export.bronze, df, load_id, BRONZE_LAYOUT, **_WRITE_OPTIONS)


def append_drop(
    warehouse: Warehouse, file_drop: RawZone, export: Export, drop_no: int
) -> bool:
    """Append one CSV file drop to an export's bronze table; return False if it was already loaded.

    Each drop is written to a partition named by ``drop_no``, alongside the rows of any earlier full load.
    """
    if warehouse.has_load(export.bronze, drop_no):
        return False
    scan = scan_export(warehouse.spark, file_drop, export.file_name)
    return append_records(
        warehouse, exclude_erased_players(warehouse, scan.rows), export, drop_no
    )


def run_bronze(warehouse: Warehouse, raw_zone: RawZone) -> DataFrame:
    """Load all six exports and return :func:`bronze_report`."""
    run_concurrently(
        warehouse.spark,
        lambda export: load_export(warehouse, raw_zone, export),
        EXPORTS,
    )
    return bronze_report(warehouse)


def bronze_report(warehouse: Warehouse) -> DataFrame:
    """Count rows, distinct keys, null ids and distinct ingestion timestamps per bronze table and console."""
    bronze_df = union_by_name(
        warehouse.table(export.bronze).selectExpr(
            f"'{export.table}' AS table_name",
            "source_folder",
            "ingestion_timestamp",
            f"{export.id_column} IS NULL AS lacks_id",
        )
        for export in EXPORTS
    )
    group_cols = ["table_name", "source_folder"]
    row_counts = bronze_df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        count_if("lacks_id").alias("n_null_ids"),
        count_distinct("ingestion_timestamp").alias("n_load_times"),
    )
    # Count distinct keys separately per table, so a task holds only one table's keys, without labels or counters.
    key_counts = union_by_name(
        warehouse.table(export.bronze)
        .groupBy("source_folder")
        .agg(
            lit(export.table).alias("table_name"),
            count_distinct(export.key_column).alias("n_keys"),
        )
        for export in EXPORTS
    )
    return row_counts.join(key_counts, group_cols).select(
        *group_cols, "n_rows", "n_keys", "n_null_ids", "n_load_times"
    )


def load_report(
    warehouse: Warehouse, export: Export, scan: ExportScan, **count_cols: str
) -> DataFrame:
    """Report each console's load status ('loaded' or 'missing') and its row count in the bronze table.

    ``count_cols`` maps additional output columns to the source columns whose non-null values they count.
    """
    agg_exprs = [
        count("*").alias("n_rows"),
        *(count(column).alias(name) for name, column in count_cols.items()),
    ]
    counts_df = warehouse.table(export.bronze).groupBy("source_folder").agg(*agg_exprs)
    statuses = {
        **dict.fromkeys(scan.loaded, "loaded"),
        **dict.fromkeys(scan.missing, "missing"),
    }
    status_df = create_literal_df(
        warehouse.spark, source_folder=list(statuses), status=list(statuses.values())
    )
    return status_df.join(counts_df, "source_folder", "left").fillna(0)


def drop_report(warehouse: Warehouse, export: Export) -> DataFrame:
    """Count rows and distinct keys per console, delivery date and file drop in an incrementally loaded table."""
    return (
        warehouse.table(export.bronze)
        .withColumns(
            {"delivered_on": col(DELIVERY_DAY), "drop_no": col(LOAD_ID).try_cast("int")}
        )
        .groupBy("source_folder", "delivered_on", "drop_no")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(export.key_column).alias("n_keys"),
        )
    )
