"""Structured Streaming jobs: incremental basket loads and live quota counters."""
