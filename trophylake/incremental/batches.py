"""Split raw records into batches by delivery date and ingest them."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame

from trophylake.sources.erased_players import exclude_erased_players
from trophylake.sources.ledger import BatchLedger
from trophylake.sources.records import filter_by_delivery_day

# A backfill loads 2023 as one batch and 2024 as two half-years; each cutoff date starts a new batch.
BACKFILL_CUTOFFS = (date(2024, 1, 1), date(2024, 7, 1))
BACKFILL_WRITER = "backfill"


class IncrementalTable(Protocol):
    """A stored table that is updated batch by batch. Write to it through :func:`ingest_batch`."""

    ledger: BatchLedger

    def apply(self, batch_id: int, *deliveries: DataFrame) -> None:
        """Merge raw records. Batch ids must increase, and an id must always refer to the same records."""

    def rows(self) -> DataFrame:
        """Return the table's current contents."""


def ingest_batch(
    table: IncrementalTable, writer: str, batch_number: int, *deliveries: DataFrame
) -> None:
    """Apply batch ``batch_number`` of ``writer``, excluding erased players. Replayed batches are skipped.

    Writers may alternate. A new batch fails if its number is below the writer's last or another is unfinished.
    """

    def apply_batch(batch_id: int) -> None:
        table.apply(
            batch_id,
            *(
                exclude_erased_players(table.ledger.warehouse, records)
                for records in deliveries
            )
        )

    table.ledger.run_once(writer, batch_number, apply_batch)


def split_delivery_batches(
    records: DataFrame, cuts: Sequence[date] = BACKFILL_CUTOFFS
) -> list[DataFrame]:
    """Split records by delivery date: before the first cutoff, between cutoffs, and from the last cutoff on."""
    return [
        filter_by_delivery_day(records, since, before)
        for since, before in pairwise([None, *cuts, None])
    ]


def backfill(
    table: IncrementalTable,
    *source_dfs: DataFrame,
    cuts: Sequence[date] = BACKFILL_CUTOFFS
) -> DataFrame:
    """Apply all source records to ``table`` in batches numbered from 1, and return its rows."""
    batches = zip(
        *(split_delivery_batches(records, cuts) for records in source_dfs), strict=True
    )
    for batch_number, deliveries in enumerate(batches, start=1):
        ingest_batch(table, BACKFILL_WRITER, batch_number, *deliveries)
    return table.rows()
