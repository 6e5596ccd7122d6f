"""Data sources and sinks: CSV exports, the landing zone and warehouse tables."""
