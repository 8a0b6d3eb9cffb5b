"""Transformations that build the nine tables from the feeds."""
