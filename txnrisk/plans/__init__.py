"""End-to-end batch jobs: each reads its tables, composes operators and writes its results."""
