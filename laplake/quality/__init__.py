"""Data quality checks for late, missing, duplicate and out-of-range feed records."""
