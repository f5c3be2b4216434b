"""Batch jobs. Each takes its input and output locations and is safe to rerun at any time."""
