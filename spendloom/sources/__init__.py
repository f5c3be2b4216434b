"""Readers and writers for input tables, CSV export directories and job-managed tables."""
