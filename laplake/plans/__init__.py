"""Work planning: resolve requests to sessions and determine which artifacts to write."""
