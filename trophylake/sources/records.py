"""Read the records of the six exports from a landing zone or a warehouse's bronze layer.

A landing zone is a directory with one Parquet table per export, such as ``raw_games.parquet``. Every
exported field is a string, and each record also includes its source console (``source_folder``)
and delivery date (``delivered_on``).
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_date, trunc

from trophylake.functions.parsing import read_date
from trophylake.functions.text import qualified_id
from trophylake.sources import exports
from trophylake.sources.catalog import Layout
from trophylake.sources.csv_exports import with_lineage
from trophylake.sources.exports import Export
from trophylake.sources.warehouse import LOAD_ID, Warehouse

_DELIVERY_METADATA_SCHEMA = "source_folder string, delivered_on date"

# Bronze keeps ``delivered_on`` as the raw string. It also stores the parsed date, whose statistics let readers
# skip files and row groups, and its quarter, which partitions the table.
DELIVERY_DAY = "delivery_day"
_DELIVERY_QUARTER = "delivery_quarter"
BRONZE_LAYOUT = Layout(
    [_DELIVERY_QUARTER],
    {
        DELIVERY_DAY: "date(ingestion_timestamp)",
        _DELIVERY_QUARTER: f"trunc({DELIVERY_DAY}, 'quarter')",
    },
)


def build_landing_schema(export: Export) -> str:
    return ", ".join(
        [*(f"{column} string" for column in export.columns), _DELIVERY_METADATA_SCHEMA]
    )


def with_key(df: DataFrame, export: Export) -> DataFrame:
    """Add the console-qualified key if the export's ID column is present."""
    if export.id_column not in map(str.lower, df.columns):
        return df
    return df.withColumn(
        export.key_column, qualified_id(export.id_column, "source_folder")
    )


def with_delivery_day(df: DataFrame) -> DataFrame:
    """Add the parsed delivery date, falling back to the ingestion date if it is missing or invalid."""
    parsed_dates = (
        [read_date("delivered_on")]
        if "delivered_on" in map(str.lower, df.columns)
        else []
    )
    return df.withColumn(
        DELIVERY_DAY, coalesce(*parsed_dates, to_date("ingestion_timestamp"))
    )


def conform_to_export_schema(bronze_df: DataFrame, export: Export) -> DataFrame:
    """Conform bronze rows to the export schema, with nulls for missing columns and ``delivered_on`` as a date."""
    existing_cols = set(map(str.lower, bronze_df.columns))
    df = bronze_df.selectExpr(
        "*",
        *(
            f"string(NULL) AS {name}"
            for name in export.columns
            if name not in existing_cols
        ),
    )
    if export.key_column not in existing_cols:
        df = with_key(df, export)
    return df.withColumn("delivered_on", col(DELIVERY_DAY)).drop(
        LOAD_ID, *BRONZE_LAYOUT.derived
    )


def filter_by_delivery_day(
    df: DataFrame, since: date | None, before: date | None
) -> DataFrame:
    """Filter to records delivered from ``since`` (inclusive) to ``before`` (exclusive); None means unbounded."""
    filtered_df = df.where(f"delivered_on >= DATE '{since}'") if since else df
    return (
        filtered_df.where(f"delivered_on < DATE '{before}'") if before else filtered_df
    )


class Records:
    """Reads records under ``root``: from bronze tables if it is a warehouse, otherwise from landing zone tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = root
        self.warehouse = Warehouse(spark, root)

    def read(
        self, export: Export, since: date | None = None, before: date | None = None
    ) -> DataFrame:
        """Read an export's string columns, plus ``source_folder`` and ``delivered_on``, for a delivery date range."""
        if not self.warehouse.exists(export.bronze):
            return filter_by_delivery_day(
                self._landed(export.landed_name, build_landing_schema(export)),
                since,
                before,
            )
        bronze_df = self.warehouse.table(export.bronze)
        bronze_df = (
            bronze_df.where(col(_DELIVERY_QUARTER) >= trunc(lit(since), "quarter"))
            if since
            else bronze_df
        )
        bronze_df = (
            bronze_df.where(col(_DELIVERY_QUARTER) < before) if before else bronze_df
        )
        export_df = conform_to_export_schema(bronze_df, export).select(
            *export.columns, "source_folder", "delivered_on"
        )
        return filter_by_delivery_day(export_df, since, before)

    def bronze(self, export: Export) -> DataFrame:
        """Like :meth:`read`, but include the lineage columns and key that the cleaning rules expect."""
        if self.warehouse.exists(export.bronze):
            return conform_to_export_schema(self.warehouse.table(export.bronze), export)
        return with_key(
            with_lineage(
                self._landed(export.landed_name, build_landing_schema(export))
            ),
            export,
        )

    def games(self) -> DataFrame:
        return self.read(exports.GAMES)

    def achievements(self) -> DataFrame:
        return self.read(exports.ACHIEVEMENTS)

    def history(self) -> DataFrame:
        return self.read(exports.HISTORY)

    def players(self) -> DataFrame:
        return self.read(exports.PLAYERS)

    def prices(self) -> DataFrame:
        return self.read(exports.PRICES)

    def libraries(self) -> DataFrame:
        return self.read(exports.LIBRARIES)

    def files(self) -> DataFrame:
        """Read small, manually created exports as unparsed text, one row per file. Landing zone only."""
        return self._landed(
            "raw_files",
            f"file_id bigint, file_name string, content string, {_DELIVERY_METADATA_SCHEMA}",
        )

    def erasure_requests(self) -> DataFrame:
        """Read players' data erasure requests. Landing zone only."""
        return self._landed(
            "erasure_requests",
            f"request_id bigint, playerid string, {_DELIVERY_METADATA_SCHEMA}",
        )

    def has_files(self) -> bool:
        return self.warehouse.files.exists(f"{self.folder}/raw_files.parquet")

    def _landed(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
