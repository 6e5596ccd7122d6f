"""Load and validate the small, manually created CSV files in the landing zone, using each file's own header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    inline,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from trophylake.functions import csv_text
from trophylake.operators.joins import lookup
from trophylake.operators.rows import select_once
from trophylake.sources.exports import ACHIEVEMENTS, Export
from trophylake.sources.records import Records
from trophylake.sources.warehouse import Warehouse

QUARANTINE_TABLE = "quarantine.csv_records"

_FILE_COLUMNS = ("file_id", "file_name", "source_folder")
_ERROR_TYPES = ("short", "long", "unclosed")


def validate_csv_files(files: DataFrame) -> DataFrame:
    """Parse each file into its column ``names`` and its ``records``, each with text, fields and a verdict.

    The verdict is 'unclosed' if the file ends inside a quoted field, 'short' or 'long' if the record's
    field count differs from the header's, and 'good' otherwise.
    """
    with_headers = select_once(
        files,
        *_FILE_COLUMNS,
        names=csv_text.column_names(csv_text.header_record("content")),
        texts=csv_text.records("content"),
    )
    parsed_records = transform(
        expr("slice(texts, 2, size(texts))"),
        lambda text: struct(
            text.alias("text"), csv_text.split_raw_fields(text).alias("fields")
        ),
    )
    validated_records = transform(
        parsed_records,
        lambda record: record.withField(
            "verdict",
            when(csv_text.ends_inside_quotes(record.text), "unclosed")
            .when(size(record.fields) < size("names"), "short")
            .when(size(record.fields) > size("names"), "long")
            .otherwise("good"),
        ),
    )
    return select_once(with_headers, *_FILE_COLUMNS, "names", records=validated_records)


def map_columns_by_header(
    validated_files: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the valid records, resolving ``columns`` by header name.

    Missing columns are null. If a header name is duplicated, its first occurrence is used.
    """
    positions = array(
        *(expr(f"int(array_position(names, '{column}')) - 1") for column in columns)
    )
    records = validated_files.withColumn("places", positions).select(
        "file_id", "source_folder", "places", inline("records")
    )
    values = [
        csv_text.unquote(expr(f"get(fields, places[{index}])")).alias(column)
        for index, column in enumerate(columns)
    ]
    return records.where("verdict = 'good'").select("file_id", "source_folder", *values)


def load_files(warehouse: Warehouse, files: DataFrame, export: Export) -> DataFrame:
    """Overwrite ``bronze.<table>_files`` with the valid records from an export's files and return the table."""
    table_name = f"{export.bronze}_files"
    records = map_columns_by_header(
        validate_csv_files(files.where(col("file_name") == export.file_name)),
        export.columns,
    )
    warehouse.replace(
        table_name, records.withColumn("ingestion_timestamp", current_timestamp())
    )
    return warehouse.table(table_name)


def quarantine_malformed_records(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Overwrite the quarantine table with all malformed records, and return counts and a status per file."""
    validated_files = validate_csv_files(files)
    malformed = validated_files.select(*_FILE_COLUMNS, posexplode("records")).where(
        "col.verdict != 'good'"
    )
    warehouse.replace(
        QUARANTINE_TABLE,
        malformed.selectExpr(
            *_FILE_COLUMNS,
            "pos + 1 AS record_no",
            "col.verdict AS reason",
            "col.text AS record",
        ),
    )
    count_exprs = [
        f"bigint(size(filter(records, r -> r.verdict = '{verdict}'))) AS n_{verdict}"
        for verdict in ("good", *_ERROR_TYPES)
    ]
    status_expr = "CASE WHEN n_short + n_long + n_unclosed > 0 THEN 'damaged' WHEN n_good > 0 THEN 'ok' ELSE 'empty' END"
    record_counts = validated_files.selectExpr(
        *_FILE_COLUMNS, "coalesce(array_size(names), 0) AS n_columns", *count_exprs
    )
    return record_counts.withColumn("status", expr(status_expr))


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report header drift per export, console and column name.

    Each row has the number of files with and without the column, its number of distinct positions,
    and the dates it was first and last seen.
    """
    export_cols = ["file_name", "source_folder"]
    header_names = csv_text.column_names(csv_text.header_record("content"))
    layouts = (
        select_once(files, *export_cols, "delivered_on", names=header_names)
        .where("names IS NOT NULL")
        .groupBy(*export_cols, "names")
        .agg(
            count("*").alias("n"),
            F.min("delivered_on").alias("since"),
            F.max("delivered_on").alias("until"),
        )
    )
    column_stats = (
        layouts.withColumn("column_name", explode(array_distinct("names")))
        .where("column_name != ''")
        .groupBy(*export_cols, "column_name")
        .agg(
            F.sum("n").alias("n_files"),
            expr("count(DISTINCT array_position(names, column_name)) AS n_positions"),
            F.min("since").alias("first_seen"),
            F.max("until").alias("last_seen"),
        )
    )
    totals = layouts.groupBy(*export_cols).agg(F.sum("n").alias("n_headers"))
    return lookup(column_stats, totals, export_cols).selectExpr(
        *export_cols,
        "column_name",
        "n_files",
        "n_headers - n_files AS n_files_without",
        "n_positions",
        "first_seen",
        "last_seen",
    )


def csv_files_by_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the achievement files regardless of column order, quoting and line endings."""
    achievements = load_files(
        Warehouse.scratch(spark), Records(spark, source_dir).files(), ACHIEVEMENTS
    )
    return achievements.drop("ingestion_timestamp")


def csv_malformed_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the structure of every file, quarantine malformed records and return a per-file report."""
    return quarantine_malformed_records(
        Warehouse.scratch(spark), Records(spark, source_dir).files()
    )


def csv_header_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report schema drift in each export: columns added, removed or reordered across deliveries."""
    return detect_header_drift(Records(spark, source_dir).files())
