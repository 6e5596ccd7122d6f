"""Event logs that retain earlier batches for reconciling late-arriving and duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trophylake.operators.months import (
    MONTH_COLUMN,
    filter_by_months,
    collect_distinct_months,
    with_month,
)
from trophylake.runtime import get_shuffle_partitions
from trophylake.sources.catalog import Layout
from trophylake.sources.warehouse import LOAD_ID, Warehouse

BATCH_ID = "batch_id"


class EventLog:
    """An append-only table partitioned by batch. Appends are idempotent, so a replayed batch adds no rows.

    If ``key`` is given, the log is bucketed by it so that a batch can join to earlier events without shuffling them.
    """

    def __init__(self, warehouse: Warehouse, name: str, key: Sequence[str] = ()):
        self.warehouse = warehouse
        self.name = name
        self.key = list(key)

    def add(self, batch_id: int, events_df: DataFrame) -> DataFrame:
        """Append a batch's events and return the stored rows."""
        layout = Layout(
            bucket_by=self.key, n_buckets=get_shuffle_partitions(self.warehouse.spark)
        )
        self.warehouse.append(self.name, events_df, batch_id, layout)
        return self.warehouse.load(self.name, batch_id)

    def rows(self) -> DataFrame:
        """Return all events with their ``batch_id``."""
        return (
            self.warehouse.table(self.name)
            .selectExpr("*", f"bigint({LOAD_ID}) AS {BATCH_ID}")
            .drop(LOAD_ID)
        )

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the :meth:`rows` whose key is in ``keys_df``, without shuffling the log."""
        return self.warehouse.entry(self.name).layout.probe(
            self.rows(), keys_df, "semi"
        )


class DatedEventLog(EventLog):
    """An event log whose events are only reconciled with others on the same ``day``.

    Files are sorted by month, and a batch reads only the months it has events in. Its cost therefore
    depends on how late the data arrives, not on how long the stream has been running.
    """

    def __init__(self, warehouse: Warehouse, name: str, day: str):
        super().__init__(warehouse, name)
        self.day = day

    def add(self, batch_id: int, events_df: DataFrame) -> DataFrame:
        return (
            super()
            .add(
                batch_id,
                with_month(events_df, self.day).sortWithinPartitions(MONTH_COLUMN),
            )
            .drop(MONTH_COLUMN)
        )

    def in_months_of(self, batch_id: int) -> DataFrame:
        """Return :meth:`rows` filtered to the months in which the batch has events."""
        months = collect_distinct_months(self.warehouse.load(self.name, batch_id))
        return filter_by_months(self.rows(), months).drop(MONTH_COLUMN)
