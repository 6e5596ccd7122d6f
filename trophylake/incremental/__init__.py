"""Tables that are updated incrementally by merging deliveries, instead of being rebuilt.

Each table is a class with ``apply(batch_id, *deliveries)`` and ``rows()``. Applying a batch is
idempotent, so a failed load can simply be retried. Schedulers and streams call ``ingest_batch``;
the functions that take ``(spark, source_dir)`` backfill a scratch warehouse from the landing zone.
"""
