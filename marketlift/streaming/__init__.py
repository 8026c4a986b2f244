"""Incremental and streaming jobs: merging daily loads and keeping aggregates current."""
