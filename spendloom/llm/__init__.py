"""Operators that turn a raw corpus into training data for language models.

All operators follow the same conventions. Those that score or classify rows return one row per input row, with their
output columns appended to the input columns. An input column with the same name as an output column is overwritten;
no other names are reserved. Duplicate rows are preserved, null text is treated as an empty string, and empty input
yields an empty result.

Nothing else in the library depends on this package.
"""

from spendloom.scaling.workers import register_pickle_by_value

register_pickle_by_value(__name__)
