"""Ingest history records from incoming CSV files into the bronze and silver layers."""

from pyspark.sql import DataFrame

from trophylake.plans.bronze import append_records
from trophylake.plans.silver import PROVENANCE_COLUMNS, process_new_loads
from trophylake.sources.exports import HISTORY
from trophylake.sources.ledger import BatchLedger
from trophylake.sources.warehouse import Warehouse


class HistorySink:
    """Write a CSV stream of the history export to the bronze and silver history tables.

    A refresh builds the same tables, so reports and the next star schema build include the streamed rows.
    Silver is derived from the stored bronze rows using the batch layer's logic, which keeps lineage consistent.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.ledger = BatchLedger(warehouse, HISTORY.bronze)

    def apply(self, batch_id: int, history_df: DataFrame) -> None:
        append_records(self.warehouse, history_df, HISTORY, f"feed-{batch_id}")
        process_new_loads(self.warehouse, HISTORY)

    def rows(self) -> DataFrame:
        return self.warehouse.rows(HISTORY.silver).drop(*PROVENANCE_COLUMNS)
