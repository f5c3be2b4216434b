"""Utilities that keep joins, windows and medians parallel under data skew."""
