"""Distinguish new batches from replays when a table has multiple writers."""

from collections.abc import Callable

from trophylake.sources.warehouse import Warehouse


class BatchOrderError(RuntimeError):
    """Raised when applying a batch out of order could lose or duplicate rows."""


class BatchLedger:
    """A persistent commit log of an incremental table's batches, stored as marker files.

    Streams number their batches from 0 and schedulers use their own numbering, so a batch is identified by both its
    writer and its number. The ledger assigns each batch a sequential per-table ID and reuses that ID on retries.
    """

    def __init__(self, warehouse: Warehouse, table_name: str):
        self.warehouse = warehouse
        self._folder = f"{warehouse.root}/_batches/{table_name}"

    def run_once(
        self, writer: str, batch_number: int, apply_batch: Callable[[int], None]
    ) -> None:
        """Call ``apply_batch`` with the batch ID, unless the batch has already been committed."""
        fs = self.warehouse.files
        markers = set(fs.names(self._folder))
        started = [
            marker.removesuffix(".begun").split("_", 2)
            for marker in markers
            if marker.endswith(".begun")
        ]
        batch_ids = {
            (prior_writer, int(prior_number)): int(prior_id)
            for prior_id, prior_number, prior_writer in started
        }

        if (writer, batch_number) not in batch_ids:
            for (prior_writer, prior_number), prior_id in batch_ids.items():
                if f"{prior_id}.done" not in markers:
                    raise BatchOrderError(
                        f"Batch {prior_number} of {prior_writer} stopped midway; repeat it first"
                    )
                if prior_writer == writer and prior_number > batch_number:
                    raise BatchOrderError(
                        f"Batch {batch_number} of {writer} is new, but comes after batch {prior_number}"
                    )
            batch_ids[writer, batch_number] = len(batch_ids) + 1
            fs.write_text(
                f"{self._folder}/{len(batch_ids)}_{batch_number}_{writer}.begun", ""
            )

        batch_id = batch_ids[writer, batch_number]
        if f"{batch_id}.done" not in markers:
            apply_batch(batch_id)
            fs.write_text(f"{self._folder}/{batch_id}.done", "")
