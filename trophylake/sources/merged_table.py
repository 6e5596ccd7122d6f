"""Upsert changes into a stored table, for file formats that don't support ``MERGE INTO``."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from trophylake.operators.differences import changed_rows
from trophylake.operators.months import (
    MONTH_COLUMN,
    filter_by_months,
    month_sql,
    collect_distinct_months,
    with_month,
)
from trophylake.runtime import checkpoint, get_shuffle_partitions
from trophylake.sources.catalog import Layout
from trophylake.sources.warehouse import Warehouse


class MergedTable:
    """A table upserted by ``key``, bucketed by that key and partitioned by the month of ``day``.

    A merge shuffles the batch to match the buckets and looks up existing rows without shuffling them. It then
    rewrites only the month partitions with changed rows. Deliveries cover recent dates, so older partitions are
    left untouched. The bucket count is fixed on the first write to the session's number of shuffle partitions.
    """

    def __init__(self, warehouse: Warehouse, name: str, key: Sequence[str], day: str):
        self.warehouse = warehouse
        self.name = name
        self.key = list(key)
        self.day = day

    def exists(self) -> bool:
        return self.warehouse.exists(self.name)

    def rows(self) -> DataFrame:
        return self.warehouse.rows(self.name)

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key is in ``keys_df``, without shuffling the table."""
        table_df = self.warehouse.table(self.name)
        if self.day in self.key:
            table_df = filter_by_months(
                table_df, collect_distinct_months(with_month(keys_df, self.day))
            )
        return self._layout().probe(table_df.drop(MONTH_COLUMN), keys_df, "semi")

    def fold(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Upsert a batch, using ``merge_fn`` to combine the existing and incoming rows for each of its keys.

        The output of ``merge_fn`` must include the batch's columns. If replaying a batch would double-count
        it, pass its ``batch_id``: the ID is committed with the data, and replays of that batch are skipped.
        """
        load_ids = [] if batch_id is None else [str(batch_id)]
        if not self.exists():
            self._create(merge_fn(batch_df), load_ids)
        elif not any(
            self.warehouse.has_load(self.name, load_id) for load_id in load_ids
        ):
            batch_df = checkpoint(merge_fn(batch_df).select(batch_df.columns))
            old_df = checkpoint(self.rows_of(batch_df))
            self._rewrite_changed_months(
                old_df,
                merge_fn(old_df.select(batch_df.columns).union(batch_df)),
                load_ids,
            )

    def replace_keys(self, keys_df: DataFrame, new_df: DataFrame) -> None:
        """Delete the rows matching ``keys_df`` and insert ``new_df``, which must contain only those keys."""
        if self.exists():
            self._rewrite_changed_months(checkpoint(self.rows_of(keys_df)), new_df)
        else:
            self._create(new_df)

    def _layout(self) -> Layout:
        if entry := self.warehouse.entry(self.name):
            return entry.layout
        return Layout(
            [MONTH_COLUMN],
            {MONTH_COLUMN: month_sql(self.day)},
            self.key,
            get_shuffle_partitions(self.warehouse.spark),
        )

    def _create(self, df: DataFrame, load_ids: Sequence[str] = ()) -> None:
        layout = self._layout()
        self.warehouse.replace(self.name, layout.in_buckets(df), layout, load_ids)

    def _rewrite_changed_months(
        self, old_df: DataFrame, new_df: DataFrame, load_ids: Sequence[str] = ()
    ) -> None:
        entry = self.warehouse.entry(self.name)
        new_df = checkpoint(new_df.select(old_df.columns))
        months = collect_distinct_months(
            with_month(changed_rows(old_df, new_df), self.day)
        )
        unmatched_df = entry.layout.probe(
            filter_by_months(self.warehouse.table(self.name), months), old_df, "anti"
        )
        merged_df = unmatched_df.unionByName(
            entry.layout.in_buckets(
                filter_by_months(with_month(new_df, self.day), months)
            )
        )
        staged = self.warehouse.stage(
            self.name, merged_df, entry.layout, [*entry.loads, *load_ids]
        )
        self.warehouse.publish_partitions(
            staged, [f"{MONTH_COLUMN}={month}" for month in months]
        )
