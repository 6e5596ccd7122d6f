"""Tables updated incrementally by Structured Streaming as files arrive.

Reports can arrive months late and must not be dropped, so watermarks cannot be used to evict state. State
is therefore kept in warehouse tables instead of executor state stores, and each micro-batch is applied
with ``foreachBatch``. Every write is keyed by batch ID, which makes replays idempotent.
"""
