"""Reusable column expressions: strict parsing and zone-free time helpers."""
