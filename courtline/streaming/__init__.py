"""Incremental and streaming loads of scoreboards and box scores."""
