"""Read an export from per-console CSV directories: ``<root>/<console>/<file name>``."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trophylake.operators.rows import quoted_name, union_by_name
from trophylake.runtime import run_concurrently
from trophylake.sources.exports import CONSOLES
from trophylake.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

LINEAGE_COLUMNS = ("source_file", "ingestion_timestamp")

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and quoted fields may contain newlines.
# With ``enforceSchema`` disabled, a part file with a mismatched header fails the load instead of shifting columns.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
}


class MissingExportError(ValueError):
    """Raised when the export file is missing for every console."""


@dataclass(frozen=True)
class RawZone:
    """The per-console CSV directories under ``root``. An export is a single file or a directory of part files.

    Quoted fields may span lines, so files are not splittable and large exports should be delivered as multiple
    files. If no field spans lines, ``csv_options={"multiLine": "false"}`` lets Spark split any file.
    """

    root: str
    consoles: Sequence[str] = CONSOLES
    csv_options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class ExportScan:
    """An export's records, along with the consoles whose files were loaded or missing."""

    rows: DataFrame
    loaded: tuple[str, ...]
    missing: tuple[str, ...]


def with_lineage(source_df: DataFrame) -> DataFrame:
    """Add the source file path and the ingestion timestamp, which is constant within a write."""
    return source_df.selectExpr(
        "*",
        "_metadata.file_path AS source_file",
        "current_timestamp() AS ingestion_timestamp",
    )


def scan_export(spark: SparkSession, raw_zone: RawZone, file_name: str) -> ExportScan:
    """Read each console's file as strings using its own header, and union the results by column name.

    Missing files are logged and skipped unless all are missing; any other error fails the load.
    """
    fs = HadoopFileSystem(spark, raw_zone.root)
    paths = {
        console: f"{fs.root}/{console}/{file_name}" for console in raw_zone.consoles
    }
    loaded = tuple(
        console for console in raw_zone.consoles if fs.exists(paths[console])
    )
    missing = tuple(console for console in raw_zone.consoles if console not in loaded)
    if not loaded:
        raise MissingExportError(
            f"No {file_name} under {raw_zone.root} for any of {', '.join(raw_zone.consoles)}"
        )
    for console in missing:
        log.warning("Skipping %s: the file is missing", paths[console])

    def read_console_csv(console: str) -> DataFrame:
        df = with_lineage(
            spark.read.options(**{**CSV_OPTIONS, **raw_zone.csv_options}).csv(
                paths[console]
            )
        )
        return df.withColumn("source_folder", lit(console))

    combined_df = union_by_name(run_concurrently(spark, read_console_csv, loaded))
    metadata_cols = [*LINEAGE_COLUMNS, "source_folder"]
    data_cols = [
        quoted_name(name) for name in combined_df.columns if name not in metadata_cols
    ]
    return ExportScan(combined_df.select(*data_cols, *metadata_cols), loaded, missing)
