"""Storage layer for results. Stored data is never deleted or overwritten."""
