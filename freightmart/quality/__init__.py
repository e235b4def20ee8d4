"""Data quality rules for incoming files and post-load checks."""
