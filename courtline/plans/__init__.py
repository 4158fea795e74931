"""Runnable jobs. Each public job is a function of ``(spark, root)`` where ``root``
is the folder holding the raw tables, and returns a DataFrame."""
