"""Outputs of the jobs: event delivery, archives and header CSV files."""
