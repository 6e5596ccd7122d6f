"""Batch warehouse jobs: ingest CSV exports into bronze, clean them into silver, publish a gold star schema.

Functions that take a ``Warehouse`` are the jobs to schedule. Those that take ``(spark, source_dir)``
run the same jobs from a landing zone into a scratch warehouse and return the stored output.
"""
