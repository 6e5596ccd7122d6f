"""Versioned catalog tables, updated by staging new files and then pointing the catalog at them.

Spark's default overwrite deletes a table before writing, so a failed job loses the existing data.
Here every write goes to a new directory, ``<root>/<schema>/<table>/v000007-<random>``, and is published
only once it completes. Readers see the previous version until then, and old files are retained.

A copy of the catalog entry is saved alongside the data so that later applications can discover the
tables even without a persistent metastore. Each table supports one writer at a time.
"""

import dataclasses
import threading
import time
import uuid
from collections.abc import Callable, Collection, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trophylake.runtime import new_scratch_path
from trophylake.sources import catalog
from trophylake.sources.catalog import Layout, TableEntry, parse_partition_values
from trophylake.sources.files import HadoopFileSystem

LOAD_ID = "load_id"

_ENTRY_FILE = "_table.json"
_DEFAULT_LAYOUT = Layout()
# Every layer consists mostly of IDs and dates stored as strings, which Snappy compresses poorly.
_FORMAT_OPTIONS = {"parquet": {"compression": "zstd"}}


class Warehouse:
    """Manages the tables stored under ``root``, registered as ``schema.table`` in the session catalog."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        is_trial: bool = False,
    ):
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.root
        self.file_format = file_format
        self.is_trial = is_trial
        self._in_catalog: dict[str, TableEntry] = {}
        self._catalog_lock = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty trial warehouse on shared storage. It can replace only other trial tables in the catalog."""
        return cls(spark, new_scratch_path(spark, "warehouse"), is_trial=True)

    def entry(self, name: str) -> TableEntry | None:
        """Return the table's latest published entry, or None if it has never been published."""
        if name in self._in_catalog:
            return self._in_catalog[name]
        entries = (
            self._read_entry(version_dir)
            for version_dir in reversed(self._version_folders(name))
        )
        return next((entry for entry in entries if entry), None)

    def exists(self, name: str) -> bool:
        return self.entry(name) is not None

    def attach(self, name: str) -> None:
        """Ensure that the table's latest published version is registered in the session catalog."""
        entry = self.entry(name)
        if entry is None:
            raise LookupError(f"{name} has not been built under {self.root}")
        self._register(entry)

    def table(self, name: str) -> DataFrame:
        self.attach(name)
        return self.spark.table(name)

    def rows(self, name: str) -> DataFrame:
        """Read the table without its load ID and derived layout columns."""
        return self.table(name).drop(LOAD_ID, *self.entry(name).layout.derived)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout = _DEFAULT_LAYOUT,
        loads: Sequence[str] = (),
        **options: object,
    ) -> None:
        """Replace a table's data and schema, recording ``loads`` as applied. ``rows`` may read from the same table."""
        self.publish(self.stage(name, rows, layout, loads, **options))

    def has_load(self, name: str, load_id: str | int) -> bool:
        entry = self.entry(name)
        return entry is not None and str(load_id) in entry.loads

    def load(self, name: str, load_id: str | int) -> DataFrame:
        """Read the rows that :meth:`append` added for ``load_id``."""
        return self.table(name).where(col(LOAD_ID) == str(load_id)).drop(LOAD_ID)

    def append(
        self,
        name: str,
        rows: DataFrame,
        load_id: str | int,
        layout: Layout = _DEFAULT_LAYOUT,
        **options: object,
    ) -> bool:
        """Append ``rows`` as partition ``load_id``; return False without writing if that load was already applied.

        Existing files are not rewritten; those written by :meth:`replace` get the load ID 'initial'. New columns
        are added to the schema and are null in existing rows. ``layout`` applies only if the table is new.
        """
        if self.has_load(name, load_id):
            return False
        current = self.entry(name)
        if current is None:
            self.publish(
                as_load_partition(
                    self.stage(
                        name, layout.in_buckets(rows), layout, [str(load_id)], **options
                    ),
                    load_id,
                )
            )
            return True

        current = (
            current
            if LOAD_ID in current.layout.partition_by
            else as_load_partition(current, "initial")
        )
        columns = dict(current.columns)
        canonical_names = {column.lower(): column for column in columns}
        rows = rows.toDF(
            *(canonical_names.get(column.lower(), column) for column in rows.columns)
        )
        for column, data_type in rows.dtypes:
            if columns.setdefault(column, data_type) != data_type:
                raise TypeError(
                    f"{name}.{column} is {columns[column]}, but the load brings {data_type}"
                )
        load_layout = dataclasses.replace(
            current.layout, partition_by=current.layout.partition_by[1:]
        )
        loads = [*current.loads, str(load_id)]
        staged = as_load_partition(
            self.stage(
                name, load_layout.in_buckets(rows), load_layout, loads, **options
            ),
            load_id,
        )
        self.publish(
            dataclasses.replace(
                staged,
                columns=columns,
                partitions=current.partitions | staged.partitions,
            )
        )
        return True

    def remove_rows(self, name: str, mark: Callable[[DataFrame], DataFrame]) -> None:
        """Delete the rows that ``mark`` flags as ``is_removed``, rewriting only the affected partitions.

        The table's layout, load history and last load timestamp are preserved.
        """
        table_df = self.table(name)
        entry = self.entry(name)
        partition_keys_df = (
            mark(table_df)
            .where("is_removed")
            .select(entry.layout.partition_key())
            .distinct()
        )
        affected_partitions = [values for (values,) in partition_keys_df.collect()]
        if affected_partitions:
            replaced_paths = [
                path
                for path in entry.partitions
                if parse_partition_values(path) in affected_partitions
            ]
            retained_df = (
                mark(self.partitions(name, replaced_paths))
                .where("is_removed IS NOT TRUE")
                .drop("is_removed")
            )
            staged = self.stage(
                name, entry.layout.in_buckets(retained_df), entry.layout, entry.loads
            )
            self.publish_partitions(
                dataclasses.replace(staged, loaded_at=entry.loaded_at), replaced_paths
            )

    def partitions(self, name: str, paths: Collection[str]) -> DataFrame:
        """Read the given partitions, pruning all others. An unpartitioned table is returned in full."""
        table_df = self.table(name)
        layout = self.entry(name).layout
        partition_keys = [lit(parse_partition_values(path)) for path in paths]
        return (
            table_df.where(layout.partition_key().isin(partition_keys))
            if layout.partition_by
            else table_df
        )

    def stage(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout = _DEFAULT_LAYOUT,
        loads: Sequence[str] = (),
        **options: object,
    ) -> TableEntry:
        """Write the table's next version without publishing it. ``options`` are passed to the DataFrameWriter."""
        current = self.entry(name)
        version = current.version + 1 if current else 1
        location = self.files.new_path(f"{self._folder(name)}/v{version:06d}")
        if derived_exprs := [
            f"{sql} AS {column}"
            for column, sql in layout.derived.items()
            if column not in rows.columns
        ]:
            rows = rows.selectExpr("*", *derived_exprs)
        options = _FORMAT_OPTIONS.get(self.file_format, {}) | options
        writer = (
            rows.write.format(self.file_format)
            .options(path=location, **options)
            .partitionBy(*layout.partition_by)
        )
        if layout.bucket_by:
            # Bucketed writes require a catalog table. The staging table is external, so dropping it keeps its files.
            staging_table = f"{name}_draft_{uuid.uuid4().hex[:8]}"
            self._create_schema(name)
            writer.bucketBy(layout.n_buckets, *layout.bucket_by).saveAsTable(
                staging_table
            )
            self.spark.sql(f"DROP TABLE {staging_table}")
        else:
            writer.save()
        paths = self.files.partition_paths(location, len(layout.partition_by))
        partitions = {path: f"{location}/{path}" for path in paths}
        metadata = (
            self.file_format,
            dict(rows.dtypes),
            layout,
            partitions,
            list(loads),
            time.time(),
            self.is_trial,
        )
        return TableEntry(name, version, location, *metadata)

    def read_staged(self, entry: TableEntry) -> DataFrame:
        """Read the rows written by a single :meth:`stage` call."""
        return self.spark.read.load(
            entry.location, format=entry.file_format, schema=entry.schema
        )

    def read_version(self, entry: TableEntry) -> DataFrame:
        """Read the table as of the version in ``entry``, without its partition columns."""
        locations = list(entry.partitions.values()) or [entry.location]
        df = self.spark.read.load(
            locations, entry.file_format, entry.schema, recursiveFileLookup=True
        )
        return df.drop(*entry.layout.partition_by)

    def publish(self, entry: TableEntry) -> None:
        """Commit a staged version as the table's current version."""
        self.files.write_text(f"{entry.location}/{_ENTRY_FILE}", entry.to_json())
        self._register(entry)

    def publish_partitions(
        self, staged: TableEntry, replaced_paths: Collection[str]
    ) -> None:
        """Replace the partitions in ``replaced_paths`` with the staged ones, dropping any with no staged rows."""
        retained = {
            path: location
            for path, location in self.entry(staged.name).partitions.items()
            if path not in replaced_paths
        }
        self.publish(
            dataclasses.replace(staged, partitions=retained | staged.partitions)
        )

    def create_view(self, name: str, query: str) -> None:
        """Create a view, or atomically replace its query if it exists."""
        self._create_schema(name)
        self.spark.sql(
            f"{'ALTER' if self.spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
        )

    def table_names(self) -> list[str]:
        """List all published tables under the warehouse root."""
        schemas = [
            schema
            for schema in self.files.names(self.root)
            if not schema.startswith("_")
        ]
        names = [
            f"{schema}.{table}"
            for schema in schemas
            for table in self.files.names(self._folder(schema))
        ]
        return [name for name in names if self.exists(name)]

    def retired_folders(self, name: str) -> list[str]:
        """List unreferenced directories from old versions, partitions and failed writes, for retention cleanup."""
        entry = self.entry(name)
        if entry is None:
            return []
        unreferenced, in_use = [], {entry.location, *entry.partitions.values()}
        for version_dir in self._version_folders(name):
            if any(path.startswith(version_dir) for path in in_use):
                partition_dirs = self._read_entry(version_dir).partitions.values()
                unreferenced += [
                    path
                    for path in partition_dirs
                    if path.startswith(version_dir) and path not in in_use
                ]
            else:
                unreferenced.append(version_dir)
        return [path for path in unreferenced if self.files.exists(path)]

    def _folder(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def _version_folders(self, name: str) -> list[str]:
        table_dir = self._folder(name)
        return [
            f"{table_dir}/{child}"
            for child in sorted(self.files.names(table_dir), key=len)
        ]

    def _read_entry(self, version_dir: str) -> TableEntry | None:
        path = f"{version_dir}/{_ENTRY_FILE}"
        return (
            TableEntry.from_json(self.files.read_text(path))
            if self.files.exists(path)
            else None
        )

    def _create_schema(self, name: str) -> None:
        schema = name.split(".")[0]
        catalog.create_schema(self.spark, schema, self._folder(schema))

    def _shown_by_catalog(self, name: str) -> TableEntry | None:
        if name in self._in_catalog:
            return self._in_catalog[name]
        location = catalog.get_table_location(self.spark, name)
        return self._read_entry(location) if location else None

    def _register(self, entry: TableEntry) -> None:
        with self._catalog_lock:
            current = self._shown_by_catalog(entry.name)
            if entry.is_trial and current and not current.is_trial:
                raise PermissionError(
                    f"A trial run may not take over {entry.name}, which lies in {current.location}"
                )
            if current != entry:
                self._create_schema(entry.name)
                catalog.sync_catalog_table(self.spark, current, entry)
            self._in_catalog[entry.name] = entry


def as_load_partition(entry: TableEntry, load_id: str | int) -> TableEntry:
    """Return a copy of ``entry`` that maps the same files under a top-level ``load_id`` partition."""
    load_path = f"{LOAD_ID}={quote(str(load_id), safe='')}"
    subpartitions = {
        f"{load_path}/{path}": location for path, location in entry.partitions.items()
    }
    return dataclasses.replace(
        entry,
        columns={**entry.columns, LOAD_ID: "string"},
        layout=dataclasses.replace(
            entry.layout, partition_by=[LOAD_ID, *entry.layout.partition_by]
        ),
        partitions=(
            subpartitions if entry.layout.partition_by else {load_path: entry.location}
        ),
    )
