"""Register data directories as external tables and views in the session catalog."""

import dataclasses
import json
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from trophylake.operators.rows import quoted_name


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and bucketing spec. ``derived`` maps layout-only columns to their SQL expressions."""

    partition_by: list[str] = field(default_factory=list)
    derived: dict[str, str] = field(default_factory=dict)
    bucket_by: list[str] = field(default_factory=list)
    n_buckets: int = 0

    def partition_key(self) -> Column:
        """Return a row's partition values as a string array, matching :func:`parse_partition_values`."""
        return array(*(col(column).cast("string") for column in self.partition_by))

    def in_buckets(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket columns, if any, so that tasks don't each write a file per bucket."""
        return df.repartition(self.n_buckets, *self.bucket_by) if self.bucket_by else df

    def probe(self, bucketed_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        """Semi or anti join a bucketed table with ``keys_df`` on its bucket columns, shuffling only the keys."""
        distinct_keys_df = self.in_buckets(keys_df.select(self.bucket_by).distinct())
        return bucketed_df.join(
            distinct_keys_df.hint("shuffle_hash"), self.bucket_by, how
        ).select(bucketed_df.columns)


@dataclass(frozen=True)
class TableEntry:
    """Metadata for an external table, including its schema and file locations.

    ``partitions`` maps paths such as ``load_id=3/month=2024-01`` to their locations. ``loads`` lists the batches
    already applied, for tables that need idempotent writes, and ``loaded_at`` is the timestamp of the latest load.
    """

    name: str
    version: int
    location: str
    file_format: str
    columns: dict[str, str]
    layout: Layout
    partitions: dict[str, str]
    loads: list[str]
    loaded_at: float
    is_trial: bool

    @classmethod
    def from_json(cls, text: str) -> "TableEntry":
        fields = json.loads(text)
        return cls(**{**fields, "layout": Layout(**fields["layout"])})

    def to_json(self) -> str:
        return json.dumps(dataclasses.asdict(self))

    @property
    def schema(self) -> str:
        partition_by = self.layout.partition_by
        column_names = [
            *(name for name in self.columns if name not in partition_by),
            *partition_by,
        ]
        return ", ".join(
            f"{quoted_name(name)} {self.columns[name]}" for name in column_names
        )

    @property
    def definition(self) -> str:
        """The ``CREATE TABLE`` clauses that ``ALTER ... LOCATION`` cannot change."""
        clauses = [f"({self.schema}) USING {self.file_format}"]
        layout = self.layout
        if layout.partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(layout.partition_by)})")
        if layout.bucket_by:
            clauses.append(
                f"CLUSTERED BY ({', '.join(layout.bucket_by)}) INTO {layout.n_buckets} BUCKETS"
            )
        return " ".join(clauses)


def parse_partition_values(path: str) -> list[str]:
    """Parse a Hive-style partition path into its string values."""
    return [unquote(segment.partition("=")[2]) for segment in path.split("/")]


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    if not spark.catalog.databaseExists(schema):
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_quote_sql_string(location)}"
        )


def get_table_location(spark: SparkSession, name: str) -> str | None:
    """Return the table's location, or None if it doesn't exist. Raise ``ValueError`` if it is not external."""
    if not spark.catalog.tableExists(name):
        return None
    details = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }
    if details["Type"] != "EXTERNAL":
        raise ValueError(
            f"The catalog's {name} is not a warehouse table; dropping it could lose data"
        )
    return details["Location"]


def sync_catalog_table(
    spark: SparkSession, current: TableEntry | None, target: TableEntry
) -> None:
    """Update the catalog table from ``current`` to ``target`` without modifying any files."""
    if current is None or current.definition != target.definition:
        # Set a partitioned table's final location last, so that an interrupted sync is retried.
        location = (
            target.location.rpartition("/")[0]
            if target.layout.partition_by
            else target.location
        )
        spark.sql(f"DROP TABLE IF EXISTS {target.name}")
        spark.sql(
            f"CREATE TABLE {target.name} {target.definition} LOCATION {_quote_sql_string(location)}"
        )
        current = dataclasses.replace(target, location=location, partitions={})
    for clause in _diff_partitions(current, target):
        spark.sql(f"ALTER TABLE {target.name} {clause}")
    if current.location != target.location:
        spark.sql(
            f"ALTER TABLE {target.name} SET LOCATION {_quote_sql_string(target.location)}"
        )


def _diff_partitions(current: TableEntry, target: TableEntry) -> list[str]:
    def format_partition_spec(path: str) -> str:
        pairs = zip(
            target.layout.partition_by, parse_partition_values(path), strict=True
        )
        return f"PARTITION ({', '.join(f'{column} = {_quote_sql_string(value)}' for column, value in pairs)})"

    clauses, added = [], []
    for path, location in target.partitions.items():
        if path not in current.partitions:
            added.append(
                f"{format_partition_spec(path)} LOCATION {_quote_sql_string(location)}"
            )
        elif current.partitions[path] != location:
            clauses.append(
                f"{format_partition_spec(path)} SET LOCATION {_quote_sql_string(location)}"
            )
    if added:
        clauses.append(f"ADD IF NOT EXISTS {' '.join(added)}")
    if dropped := [
        format_partition_spec(path)
        for path in current.partitions
        if path not in target.partitions
    ]:
        clauses.append(f"DROP IF EXISTS {', '.join(dropped)}")
    return clauses


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
