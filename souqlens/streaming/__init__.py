"""Structured Streaming jobs: daily monitors, late-row quarantine and keyed merges."""
