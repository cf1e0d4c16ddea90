"""Batch operators over event DataFrames: report, marts, live figures,
sessions, sliding windows and quality checks."""
