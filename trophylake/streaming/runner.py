"""Read directories as file streams and write them to incremental tables."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from trophylake.incremental.batches import IncrementalTable, ingest_batch
from trophylake.operators.rows import union_by_name
from trophylake.sources.csv_exports import CSV_OPTIONS, with_lineage
from trophylake.sources.exports import CONSOLES, Export
from trophylake.sources.files import HadoopFileSystem
from trophylake.sources.records import build_landing_schema


def _build_stream_reader(
    spark: SparkSession, schema: str, max_files: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def read_landing_stream(
    spark: SparkSession, landing_dir: str, export: Export, max_files: int | None = None
) -> DataFrame:
    """Stream an export's Parquet files from ``landing_dir``, with at most ``max_files`` per micro-batch."""
    return (
        _build_stream_reader(spark, build_landing_schema(export), max_files)
        .option("recursiveFileLookup", True)
        .parquet(landing_dir)
    )


def read_csv_stream(
    spark: SparkSession,
    root_dir: str,
    export: Export,
    consoles: Sequence[str] = CONSOLES,
    max_files: int | None = None,
) -> DataFrame:
    """Stream an export's CSV files from ``<root_dir>/<console>`` as string columns and add lineage columns.

    The schema is declared explicitly, so a file whose header differs from the export's fails the query.
    """
    schema = ", ".join(f"{column} string" for column in export.columns)

    def read_console_stream(console: str) -> DataFrame:
        reader = _build_stream_reader(spark, schema, max_files).options(
            **CSV_OPTIONS, recursiveFileLookup=True
        )
        return with_lineage(reader.csv(f"{root_dir}/{console}")).withColumn(
            "source_folder", lit(console)
        )

    return union_by_name(map(read_console_stream, consoles))


def start_stream(
    stream_df: DataFrame,
    table: IncrementalTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that writes to ``table``, resuming from the checkpoint in ``checkpoint_dir``.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query runs until stopped. Otherwise, it processes
    the available files and terminates. Merges and other streams may write to the table before and after.
    Deleting the checkpoint creates a new stream, which reprocesses all of its files.
    """
    fs = HadoopFileSystem(stream_df.sparkSession, checkpoint_dir)

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        stream_id = json.loads(fs.read_text(f"{fs.root}/metadata"))["id"]
        ingest_batch(table, f"stream-{stream_id}", micro_batch_id, batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", fs.root)
        .trigger(**trigger)
        .start()
    )


def process_available_files(
    stream_df: DataFrame, table: IncrementalTable, checkpoint_dir: str
) -> None:
    """Ingest all unprocessed files, then stop."""
    start_stream(stream_df, table, checkpoint_dir).awaitTermination()
