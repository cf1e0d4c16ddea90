"""End-to-end jobs: read the tables, run operators, write and return results."""
