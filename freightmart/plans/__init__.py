"""End-to-end batch jobs that read files and write tables."""
