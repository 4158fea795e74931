"""Readers for the raw tables, landed service responses and salary files, and writers."""
