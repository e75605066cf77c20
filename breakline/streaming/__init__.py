"""Structured Streaming jobs: exactly-once file ingest and route counts.

Both run with an available-now trigger, so each run processes what has
arrived since the last one and stops; the checkpoint makes them restartable.
"""
