"""Analyses implemented as DataFrame transformations. They do not write any output."""
