"""Timing feed readers and the cleaned views used by downstream analyses."""
