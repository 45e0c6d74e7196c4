"""Readers of landed dumps, clean CSV files and the fetch log; the hour manifest and the fetch."""
