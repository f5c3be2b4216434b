"""Change point detection for resource costs, using binary segmentation of weekly medians."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    get,
    lit,
    pandas_udf,
    posexplode,
    size,
    sort_array,
    struct,
    trunc,
)

from spendloom.functions.columns import all_not_null
from spendloom.functions.money import cents_as_double
from spendloom.scaling.medians import compute_medians
from spendloom.scaling.workers import register_pickle_by_value
from spendloom.schema import CHARGE_KEY, RESOURCE_KEY

register_pickle_by_value(__name__)

_HALF_CENTS_PER_DOLLAR = 200

# Floating-point comparisons within this relative tolerance are rechecked in exact arithmetic.
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ChangePointRules:
    """Criteria for accepting a split as a sustained level shift.

    Each side has at least ``min_weeks`` values, the split leaves less than ``max_spread_left`` of the
    sum of squared deviations, and the means differ by more than ``min_shift`` of the larger one.
    """

    min_weeks: int = 4
    max_spread_left: Fraction = Fraction(1, 2)
    min_shift: Fraction = Fraction(1, 4)

    def boundaries(self, sequences: Sequence[Sequence[float]]) -> list[np.ndarray]:
        """Segment integer-valued sequences in one batch, returning each one's segment starts followed by its length."""
        lengths = np.array([len(sequence) for sequence in sequences])
        values = np.concatenate(sequences)
        ends = np.cumsum(lengths)
        sequence_offsets = ends - lengths
        starts = sequence_offsets
        all_starts = [sequence_offsets]
        while len(starts):
            offsets = self._cuts(values, starts, ends - starts)
            has_split = offsets > 0
            all_starts.append((starts + offsets)[has_split])
            starts = np.concatenate([starts[has_split], all_starts[-1]])
            ends = np.concatenate([all_starts[-1], ends[has_split]])
        starts = np.sort(np.concatenate(all_starts))
        starts_by_sequence = np.split(
            starts, np.searchsorted(starts, sequence_offsets[1:])
        )
        return [
            np.append(indices - indices[0], length)
            for indices, length in zip(starts_by_sequence, lengths)
        ]

    def _cuts(
        self, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute :meth:`_exact_cut` for many segments at once, using a prefix-sum matrix with one row per segment."""
        rows = np.arange(len(starts))
        n = lengths[:, None]
        k = np.arange(1, lengths.max() + 1)
        first_value = values[starts]
        centred = np.where(
            k <= n,
            values.take(starts[:, None] + k - 1, mode="clip") - first_value[:, None],
            0,
        ).astype(float)
        prefix_sums = centred.cumsum(axis=1)
        total = prefix_sums[:, -1]
        scaled_sse = lengths * (centred * centred).sum(axis=1) - total * total
        is_valid_split = (k >= self.min_weeks) & (n - k >= self.min_weeks)
        gains = np.where(
            is_valid_split,
            (n * prefix_sums - k * total[:, None]) ** 2 / np.maximum(k * (n - k), 1),
            0,
        )
        best_split = gains.argmax(axis=1) + 1
        gain = gains.max(axis=1)

        left_mean = first_value + prefix_sums[rows, best_split - 1] / best_split
        right_mean = first_value + (
            total - prefix_sums[rows, best_split - 1]
        ) / np.maximum(lengths - best_split, 1)
        level = np.maximum(abs(left_mean), abs(right_mean))
        gain_margin = gain - float(1 - self.max_spread_left) * scaled_sse
        shift_margin = abs(right_mean - left_mean) - float(self.min_shift) * level
        is_unique = (gains >= (gain - _FLOAT_TOLERANCE * scaled_sse)[:, None]).sum(
            axis=1
        ) == 1
        is_accepted = (
            is_unique
            & (gain_margin > _FLOAT_TOLERANCE * scaled_sse)
            & (shift_margin > _FLOAT_TOLERANCE * level)
        )
        is_candidate = (
            (gain > 0)
            & (gain_margin >= -_FLOAT_TOLERANCE * scaled_sse)
            & (shift_margin >= -_FLOAT_TOLERANCE * level)
        )
        offsets = np.where(is_accepted, best_split, 0)
        for row in np.flatnonzero(is_candidate & ~is_accepted):
            offsets[row] = self._exact_cut(
                list(map(int, values[starts[row] : starts[row] + lengths[row]]))
            )
        return offsets

    def _exact_cut(self, values: list[int]) -> int:
        """Return the left segment's length for the earliest best split, or 0 if that split does not qualify."""
        n = len(values)
        prefix_sums = [0, *accumulate(values)]
        best_split, gain, weight = None, 0, 1
        for k in range(self.min_weeks, n - self.min_weeks + 1):
            contrast = (n * prefix_sums[k] - k * prefix_sums[n]) ** 2
            if contrast * weight > gain * k * (n - k):
                best_split = k
                gain = contrast
                weight = k * (n - k)
        if best_split is None:
            return 0
        scaled_sse = n * sum(value * value for value in values) - prefix_sums[n] ** 2
        if scaled_sse - Fraction(gain, weight) >= self.max_spread_left * scaled_sse:
            return 0
        left_mean = Fraction(prefix_sums[best_split], best_split)
        right_mean = Fraction(prefix_sums[n] - prefix_sums[best_split], n - best_split)
        return (
            best_split
            if abs(right_mean - left_mean)
            > self.min_shift * max(abs(left_mean), abs(right_mean))
            else 0
        )


def detect_spend_change_points(
    costs: DataFrame, rules: ChangePointRules = ChangePointRules()
) -> DataFrame:
    """Return the weeks in which a resource's cost shifted to a new level, with the levels before and after.

    Spark aggregates the charges to one median per resource and week, which suppresses transient spikes and
    bounds each sequence's length by the number of weeks. Only split selection runs in Python.
    """
    charges = costs.where(all_not_null(*CHARGE_KEY, "cost")).withColumn(
        "week", trunc("date", "week")
    )
    weekly_median = struct("week", (col("median") * 2).alias("half_cents"))
    segmented = (
        compute_medians(charges, [*RESOURCE_KEY, "week"], cents_as_double())
        .groupBy(*RESOURCE_KEY)
        .agg(sort_array(collect_list(weekly_median)).alias("weeks"))
        .where(size("weeks") >= 2 * rules.min_weeks)
        .withColumn("boundaries", _find_segment_boundaries("weeks.half_cents", rules))
    )
    boundary = col("cut")
    prev_boundary, next_boundary = (
        get("boundaries", col("index") + offset) for offset in (-1, 1)
    )
    return (
        segmented.select("*", posexplode("boundaries").alias("index", "cut"))
        .where(prev_boundary.isNotNull() & next_boundary.isNotNull())
        .select(
            *RESOURCE_KEY,
            get("weeks.week", boundary).alias("week_start"),
            _segment_mean(prev_boundary, boundary).alias("level_before"),
            _segment_mean(boundary, next_boundary).alias("level_after"),
        )
    )


def _find_segment_boundaries(sequence_col: str, rules: ChangePointRules) -> Column:
    @pandas_udf("array<int>")
    def segment(sequences: pd.Series) -> pd.Series:
        return pd.Series(rules.boundaries(sequences.tolist()))

    # Marked as nondeterministic only so that Spark does not evaluate the UDF a second time for a filter.
    return segment.asNondeterministic()(sequence_col)


def _segment_mean(start: Column, end: Column) -> Column:
    """Return the mean, in dollars, of the row's weekly medians from index ``start`` to ``end`` (exclusive)."""
    values = F.slice("weeks.half_cents", start + 1, end - start)
    total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
    return total / ((end - start) * _HALF_CENTS_PER_DOLLAR)
