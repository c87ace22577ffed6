"""End-to-end batch jobs: read, compute and write one result."""
