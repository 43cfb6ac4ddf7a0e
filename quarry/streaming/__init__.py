"""Structured Streaming jobs: file and table streams, complete-mode counts,
append-mode archives, de-duplicating ingest, and stream-stream joins."""
